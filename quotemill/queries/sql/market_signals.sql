-- Returns, macro changes, regime and rolling correlations.
WITH rolling AS (
    SELECT pair_id, month_start,
        min(a_avg) OVER recent < max(a_avg) OVER recent AS moves,
        if(moves AND min(b_avg) OVER recent < max(b_avg) OVER recent,
            corr(a_avg, b_avg) OVER recent, NULL) AS corr_ab_12m,
        if(moves AND min(dxy) OVER recent < max(dxy) OVER recent,
            corr(a_avg, dxy) OVER recent, NULL) AS corr_dxy_12m,
        if(moves AND min(vix) OVER recent < max(vix) OVER recent,
            corr(a_avg, vix) OVER recent, NULL) AS corr_vix_12m
    FROM monthly_panel
    WHERE in_overlap_window
    WINDOW recent AS (PARTITION BY pair_id ORDER BY month_start ROWS 11 PRECEDING)
)
SELECT pair_id, month_start, a_avg, b_avg, dxy, cpi, vix, in_overlap_window,
    100 * (a_avg / lag(a_avg) OVER by_month - 1) AS a_return_pct,
    100 * (b_avg / lag(b_avg) OVER by_month - 1) AS b_return_pct,
    100 * (dxy / nullif(lag(dxy) OVER by_month, 0) - 1) AS dxy_change_pct,
    vix - lag(vix) OVER by_month AS vix_change,
    100 * (cpi / nullif(lag(cpi, 12) OVER by_month, 0) - 1) AS inflation_yoy_pct,
    if(vix < 17, 'calm', if(vix >= 25, 'stressed', 'neutral')) AS vix_regime,
    corr_ab_12m, corr_dxy_12m, corr_vix_12m
FROM monthly_panel LEFT JOIN rolling USING (pair_id, month_start)
WINDOW by_month AS (PARTITION BY pair_id ORDER BY month_start)

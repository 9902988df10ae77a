-- The swing of the rolling correlation, beside the full-period ones.
WITH rolling AS (
    SELECT *,
        if(count(*) OVER recent = 12
                AND min(a_avg) OVER recent < max(a_avg) OVER recent
                AND min(b_avg) OVER recent < max(b_avg) OVER recent,
            corr(a_avg, b_avg) OVER recent, NULL) AS r
    FROM market_signals
    WINDOW recent AS (PARTITION BY pair_id ORDER BY month_start ROWS 11 PRECEDING)
)
SELECT pair_id, count(r) AS windows, avg(r) AS mean_corr, min(r) AS min_corr, max(r) AS max_corr,
    avg((round(r, 12) < 0)::INT) AS negative_share,
    if(min(a_avg) < max(a_avg) AND min(b_avg) < max(b_avg), corr(a_avg, b_avg), NULL) AS level_corr,
    if(stddev_pop(a_return_pct) > 1e-11 AND stddev_pop(b_return_pct) > 1e-11,
        corr(a_return_pct, b_return_pct), NULL) AS return_corr
FROM rolling
GROUP BY pair_id

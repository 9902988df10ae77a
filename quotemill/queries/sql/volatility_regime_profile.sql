-- Mean returns per band of market stress.
SELECT pair_id, if(vix <= 25, if(vix < 15, 'LOW', 'MEDIUM'), 'HIGH') AS vix_band,
    count(*) AS months,
    round(avg(vix)::DECIMAL(38, 11), 2)::DOUBLE AS avg_vix,
    round(avg(vix_vol_of_vol)::DECIMAL(38, 11), 2)::DOUBLE AS avg_vol_of_vol,
    round(avg(100 * (a_avg / a_before - 1))::DECIMAL(38, 11), 2)::DOUBLE AS avg_a_return_pct,
    round(avg(100 * (b_avg / b_before - 1))::DECIMAL(38, 11), 2)::DOUBLE AS avg_b_return_pct
FROM (
    SELECT *, lag(a_avg) OVER by_month AS a_before, lag(b_avg) OVER by_month AS b_before
    FROM monthly_panel
    WHERE in_overlap_window
    WINDOW by_month AS (PARTITION BY pair_id ORDER BY month_start)
)
GROUP BY ALL

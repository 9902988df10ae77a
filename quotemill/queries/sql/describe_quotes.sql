-- Summary statistics of every series.
SELECT symbol, series, count(*) AS value_count, avg(v) AS mean_value, stddev_samp(v) AS sd_value,
    min(v) AS min_value, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
    quantile_cont(v, 0.75) AS q3, max(v) AS max_value
FROM (
    SELECT symbol, series, quote_value AS v FROM sheet_quotes_long
    UNION ALL
    SELECT symbol, 'close_price', close_price FROM stage_daily_bars
)
WHERE v IS NOT NULL
GROUP BY ALL

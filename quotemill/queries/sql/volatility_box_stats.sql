-- Box-plot figures of monthly volatility.
WITH boxes AS (
    SELECT symbol, count(*) AS months, avg(volatility) AS mean_volatility,
        quantile_cont(volatility, 0.25) AS q1,
        quantile_cont(volatility, 0.5) AS median,
        quantile_cont(volatility, 0.75) AS q3
    FROM monthly_price_stats
    WHERE volatility IS NOT NULL
    GROUP BY symbol
)
SELECT boxes.*, min(volatility) AS whisker_low, max(volatility) AS whisker_high,
    any_value(months) - count(*) AS outlier_months
FROM boxes JOIN monthly_price_stats USING (symbol)
WHERE volatility BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)
GROUP BY ALL

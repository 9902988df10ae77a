-- Each pair's line of return on inflation, with its standard error.
WITH points AS (
    SELECT pair_id, month_start, inflation_yoy_pct AS x, a_return_pct AS y
    FROM market_signals
    WHERE x + y IS NOT NULL
), fits AS (
    SELECT pair_id, count(*) AS n, avg(x) AS mean_x, count(*) * var_pop(x) AS sxx,
        regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept
    FROM points
    GROUP BY pair_id
    HAVING max(x) - min(x) > 1e-11
)
SELECT pair_id, month_start, x AS inflation_yoy_pct, y AS a_return_pct,
    intercept + slope * x AS fitted,
    (sum((y - intercept - slope * x) ** 2) OVER (PARTITION BY pair_id) / nullif(n - 2, 0)
        * (1 / n + (x - mean_x) ** 2 / sxx)) ** 0.5 AS std_error
FROM points LEFT JOIN fits USING (pair_id)

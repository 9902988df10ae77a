-- The five filled and standardised features.
WITH stacked AS (
    SELECT pair_id, month_start, unnest(range(5)) AS feature,
        unnest([a_return_pct, b_return_pct, a_volatility, b_volatility, inflation_yoy_pct]) AS given
    FROM market_signals JOIN monthly_panel USING (pair_id, month_start)
    WHERE a_return_pct + b_return_pct IS NOT NULL
), filled AS (
    SELECT *, coalesce(given, median(given) OVER (PARTITION BY pair_id, feature)) AS x FROM stacked
), scaled AS (
    SELECT *, if(stddev_pop(x) OVER alike > 1e-11,
        (x - avg(x) OVER alike) / stddev_pop(x) OVER alike, 0) AS z
    FROM filled
    WINDOW alike AS (PARTITION BY pair_id, feature)
)
SELECT pair_id, month_start, zs[1] AS z_a_return, zs[2] AS z_b_return,
    zs[3] AS z_a_volatility, zs[4] AS z_b_volatility, zs[5] AS z_inflation
FROM (
    SELECT pair_id, month_start, list(if(abs(z) < 1e-9, 0, z) ORDER BY feature) AS zs
    FROM scaled
    GROUP BY ALL
)

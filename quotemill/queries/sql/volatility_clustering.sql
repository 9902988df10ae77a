-- The correlation of each absolute move with the one before.
WITH couples AS (
    SELECT symbol, abs(pct_change) AS x,
        lag(abs(pct_change)) OVER (PARTITION BY symbol ORDER BY trade_date) AS y
    FROM daily_fact
    WHERE pct_change IS NOT NULL
    QUALIFY y IS NOT NULL
), measured AS (
    SELECT symbol, count(x) AS paired_days,
        if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL)::DECIMAL(38, 12) AS r
    FROM price_summary LEFT JOIN couples USING (symbol)
    GROUP BY symbol
)
SELECT symbol, paired_days, round(r, 3)::DOUBLE AS autocorrelation,
    if(r > 0.1, if(r > 0.2, 'VOLATILITY CLUSTERS', 'MILD CLUSTERING'), 'NO CLUSTERING') AS verdict
FROM measured

-- The mean move on the equity index's worst days.
WITH moves AS (
    SELECT symbol, pct_change,
        100 * (round(sp500_index * 10000)
            / nullif(lag(round(sp500_index * 10000)) OVER by_day, 0) - 1) AS index_return
    FROM daily_fact
    WHERE sp500_index IS NOT NULL
    WINDOW by_day AS (PARTITION BY symbol ORDER BY trade_date)
    QUALIFY index_return IS NOT NULL
), thresholds AS (
    SELECT symbol, list(index_return ORDER BY index_return)[1 + (count(*) - 1) // 20] AS worst_to
    FROM moves
    GROUP BY symbol
)
SELECT symbol, count(*) AS worst_days,
    round(avg(index_return)::DECIMAL(38, 11), 2)::DOUBLE AS avg_index_return_pct,
    round(avg(pct_change)::DECIMAL(38, 11), 3)::DOUBLE AS avg_asset_return_pct,
    if(sum(pct_change::DECIMAL(38, 4)) > 0,
        'SAFE HAVEN BEHAVIOUR CONFIRMED', 'NO SAFE-HAVEN EFFECT') AS verdict
FROM moves JOIN thresholds USING (symbol)
WHERE index_return <= worst_to
GROUP BY symbol

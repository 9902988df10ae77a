-- The oil fund's returns against those of leg b.
WITH moves AS (
    SELECT pair_id,
        round(oil_etf_close / lag(oil_etf_close) OVER by_day - 1, 14) AS x,
        round(close_price / lag(close_price) OVER by_day - 1, 14) AS y
    FROM asset_pairs
    JOIN sheet_days s ON s.symbol = symbol_a AND oil_etf_close > 0
    JOIN stage_daily_bars b ON b.symbol = symbol_b AND trade_date = quote_date
    WINDOW by_day AS (PARTITION BY pair_id ORDER BY trade_date)
)
SELECT pair_id, count(x) AS days_compared,
    if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation,
    count(*) FILTER (greatest(x, y) > 0.01 AND least(x, y) < -0.01) AS opposite_days
FROM asset_pairs LEFT JOIN moves USING (pair_id)
WHERE symbol_a IN (SELECT symbol FROM delivered_sheets)
GROUP BY pair_id

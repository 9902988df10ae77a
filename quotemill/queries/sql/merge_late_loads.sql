-- The initial table after the later loads have been merged into it.
WITH changes AS (
    SELECT * FROM ranked_bar_versions
    WHERE loaded_at >= TIMESTAMP '2015-01-01'
    QUALIFY place = min(place) OVER (PARTITION BY symbol, trade_date)
)
SELECT * EXCLUDE (place), 'KEPT' AS merge_action
FROM initial_bars ANTI JOIN changes USING (symbol, trade_date)
UNION ALL
SELECT * EXCLUDE (place), 'INSERTED'
FROM changes ANTI JOIN initial_bars USING (symbol, trade_date)
UNION ALL
SELECT symbol, trade_date, c.open_price, c.high_price, c.low_price, c.close_price, c.trade_volume,
    t.sp500_index, t.dow_jones_index, t.usd_index, t.gold_etf_price, t.oil_etf_price,
    c.loaded_at, t.file_name, 'UPDATED'
FROM initial_bars t JOIN changes c USING (symbol, trade_date)

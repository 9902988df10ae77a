-- The best version of each bar five minutes before the latest load.
SELECT symbol, trade_date, open_price, high_price, low_price, close_price, trade_volume,
    loaded_at, file_name
FROM ranked_bar_versions
WHERE loaded_at <= (SELECT max(loaded_at) - INTERVAL 300 SECOND FROM delivered_bars)
QUALIFY place = min(place) OVER (PARTITION BY symbol, trade_date)

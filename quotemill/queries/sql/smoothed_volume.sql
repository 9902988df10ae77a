-- The mean of the last 21 recorded volumes, in thousands.
SELECT symbol, trade_date, close_price, trade_volume,
    if(count(*) OVER recent = 21, sum(trade_volume) OVER recent / 21000, NULL) AS smooth_volume_k
FROM stage_daily_bars
WHERE trade_volume IS NOT NULL
WINDOW recent AS (PARTITION BY symbol ORDER BY trade_date ROWS 20 PRECEDING)

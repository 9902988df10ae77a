-- All-time figures of the close.
SELECT symbol, count(*) AS trading_days,
    max(close_price) AS all_time_high,
    min(close_price) AS all_time_low,
    round(avg(close_price)::DECIMAL(38, 8), 2)::DOUBLE AS avg_price,
    round(stddev_samp(close_price)::DECIMAL(38, 10), 2)::DOUBLE AS price_stddev
FROM stage_daily_bars
GROUP BY symbol

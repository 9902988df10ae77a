-- Closes reduced to months.
SELECT symbol, date_trunc('month', trade_date)::DATE AS month_start,
    count(*) AS trading_days,
    avg(close_price) AS avg_close,
    stddev_samp(close_price) / avg(close_price) AS volatility,
    try_cast(sum(trade_volume) AS BIGINT) AS total_volume
FROM clean_closes
GROUP BY ALL

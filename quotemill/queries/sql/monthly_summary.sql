-- Price and volume per month.
SELECT symbol, strftime(trade_date, '%Y-%m') AS year_month,
    year(trade_date)::INT AS year, strftime(trade_date, '%b') AS month_name,
    count(*) AS trading_days,
    round(avg(close_price)::DECIMAL(38, 8), 2)::DOUBLE AS avg_close,
    round(max(close_price)::DECIMAL(18, 4), 2)::DOUBLE AS month_high,
    round(min(close_price)::DECIMAL(18, 4), 2)::DOUBLE AS month_low,
    ((2 * sum(trade_volume) + sign(sum(trade_volume)) * count(trade_volume))
        // (2 * count(trade_volume)))::BIGINT AS avg_volume
FROM stage_daily_bars
GROUP BY ALL

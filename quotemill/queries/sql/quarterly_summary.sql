-- Price per quarter.
SELECT symbol, strftime(trade_date, '%Y-Q') || quarter(trade_date) AS year_quarter,
    count(*) AS trading_days,
    round(avg(close_price)::DECIMAL(38, 8), 2)::DOUBLE AS avg_price,
    round(min(close_price)::DECIMAL(18, 4), 2)::DOUBLE AS min_price,
    round(max(close_price)::DECIMAL(18, 4), 2)::DOUBLE AS max_price,
    year(trade_date) IN (2014, 2015, 2016) AS in_crash_years
FROM stage_daily_bars
GROUP BY ALL

-- Price, volume and return per year.
SELECT *,
    round((100 * (year_close / year_open - 1))::DECIMAL(38, 11), 2)::DOUBLE AS annual_return_pct
FROM (
    SELECT symbol, year(trade_date)::INT AS year, count(*) AS trading_days,
        round(min(close_price)::DECIMAL(18, 4), 2)::DOUBLE AS year_low,
        round(max(close_price)::DECIMAL(18, 4), 2)::DOUBLE AS year_high,
        round(avg(close_price)::DECIMAL(38, 8), 2)::DOUBLE AS year_avg,
        try_cast(sum(trade_volume) AS BIGINT) AS total_volume,
        first(close_price ORDER BY trade_date) AS year_open,
        last(close_price ORDER BY trade_date) AS year_close
    FROM stage_daily_bars
    GROUP BY ALL
)

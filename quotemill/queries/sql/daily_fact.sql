-- Bars with calendar columns and indicators. Going through a decimal makes rounding exact.
SELECT symbol, trade_date,
    year, quarter, month, month_name, year_quarter, year_month, is_weekday,
    open_price, high_price, low_price, close_price, trade_volume,
    sp500_index, dow_jones_index, usd_index, gold_etf_price, oil_etf_price,
    round(high_price::DECIMAL(18, 4) - low_price::DECIMAL(18, 4), 2)::DOUBLE AS daily_range,
    round((100 * (close_price::DECIMAL(18, 4) - open_price::DECIMAL(18, 4))
        / nullif(open_price, 0))::DECIMAL(38, 12), 4)::DOUBLE AS pct_change,
    avg(close_price::DECIMAL(18, 4)) OVER (by_day ROWS 6 PRECEDING) AS ma7_close,
    avg(close_price::DECIMAL(18, 4)) OVER (by_day ROWS 29 PRECEDING) AS ma30_close,
    avg(close_price::DECIMAL(18, 4)) OVER (by_day ROWS 89 PRECEDING) AS ma90_close,
    lag(close_price) OVER by_day AS prev_day_close,
    (close_price - lag(close_price) OVER by_day)::DECIMAL(18, 4)::DOUBLE AS dod_change,
    stddev_samp(close_price) OVER (by_day ROWS 6 PRECEDING) AS volatility_7d
FROM stage_daily_bars LEFT JOIN date_dimension ON calendar_date = trade_date
WINDOW by_day AS (PARTITION BY symbol ORDER BY trade_date)

-- A profile of each symbol's raw rows.
SELECT symbol, count(*) AS total_rows,
    count(DISTINCT date_text) AS distinct_dates,
    count(*) - count(close_text) AS missing_close,
    count(close_text) - count(lenient_close_price) AS unparseable_prices,
    min(trade_date) AS earliest_date, max(trade_date) AS latest_date
FROM exact_bars
GROUP BY symbol

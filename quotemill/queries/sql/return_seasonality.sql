-- The mean daily return of each month of the year, scaled to a month.
SELECT symbol, month(trade_date)::INT AS month, count(*) AS return_days,
    21 * avg(100 * dod_change / prev_day_close) AS typical_return_pct
FROM daily_fact
WHERE prev_day_close IS NOT NULL
GROUP BY symbol, month(trade_date)

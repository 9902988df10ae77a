-- The date dimension with the number of bars on each day.
SELECT d.*, count(b.symbol) AS symbols_traded
FROM date_dimension d LEFT JOIN stage_daily_bars b ON b.trade_date = d.calendar_date
GROUP BY ALL

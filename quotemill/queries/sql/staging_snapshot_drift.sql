-- How far current staging has moved from the initial table.
SELECT symbol,
    count(earlier.close_price) AS copy_rows,
    count(*) AS current_rows,
    count(*) - count(earlier.close_price) AS added_rows,
    count(*) FILTER (earlier.close_price <> later.close_price) AS changed_closes
FROM stage_daily_bars later LEFT JOIN initial_bars earlier USING (symbol, trade_date)
GROUP BY symbol

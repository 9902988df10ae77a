-- The typed rows that may be staged.
SELECT * FROM type_raw_bars
WHERE trade_date IS NOT NULL AND close_price > 0 AND low_price <= high_price

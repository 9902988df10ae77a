-- Staged bars that look wrong.
WITH bars AS (
    SELECT *, lag(trade_date) OVER (PARTITION BY symbol ORDER BY trade_date) AS earlier
    FROM stage_daily_bars
), found AS (
    SELECT *, 'HIGH_TOO_LOW' AS finding FROM bars
    WHERE high_price < close_price OR high_price < open_price
    UNION ALL
    SELECT *, 'WEEKEND' FROM bars WHERE isodow(trade_date) > 5
    UNION ALL
    SELECT *, 'GAP' FROM bars WHERE trade_date - earlier > 5
)
SELECT symbol, trade_date, finding, dayname(trade_date) AS day_name,
    open_price, high_price, close_price,
    if(finding = 'GAP', earlier, NULL) AS previous_date,
    (trade_date - previous_date)::INT AS gap_days
FROM found

-- Returns and growth on the dates that a basket's members share.
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY basket_id) AS size
    FROM (SELECT DISTINCT basket_id, symbol FROM basket_members)
), aligned AS (
    SELECT basket_id, symbol, trade_date, close_price, round(close_price * 10000) AS units
    FROM members JOIN stage_daily_bars USING (symbol)
    QUALIFY count(*) OVER (PARTITION BY basket_id, trade_date) = size
)
SELECT * EXCLUDE (units),
    100 * (units - lag(units) OVER by_day) / lag(units) OVER by_day AS return_pct,
    100 * units / first(units) OVER by_day AS rebased
FROM aligned
WINDOW by_day AS (PARTITION BY basket_id, symbol ORDER BY trade_date)

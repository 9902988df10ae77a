-- Growth and risk of each basket member.
SELECT basket_id, symbol, count(return_pct) AS return_days,
    sqrt(252 * var_samp(return_pct)) AS annualised_vol_pct,
    count(*) FILTER (return_pct NOT BETWEEN -5 AND 5) AS big_move_days,
    first(trade_date ORDER BY return_pct DESC NULLS LAST, trade_date) AS best_date,
    max(return_pct) AS best_return_pct,
    first(trade_date ORDER BY return_pct NULLS LAST, trade_date) AS worst_date,
    min(return_pct) AS worst_return_pct,
    first(trade_date ORDER BY close_price DESC, trade_date) AS peak_date,
    first(trade_date ORDER BY close_price, trade_date) AS trough_date,
    last(rebased ORDER BY trade_date) AS final_value,
    100 * min(close_price / peak - 1) AS max_drawdown_pct
FROM (
    SELECT *, max(close_price) OVER (PARTITION BY basket_id, symbol ORDER BY trade_date) AS peak
    FROM basket_returns
)
GROUP BY basket_id, symbol
HAVING return_days > 0

-- Volatility, big moves and the worst drawdown.
SELECT symbol, count(pct_change) AS return_days,
    round(stddev_samp(pct_change)::DECIMAL(38, 11), 3)::DOUBLE AS daily_vol_pct,
    round(sqrt(252 * var_samp(pct_change))::DECIMAL(38, 11), 1)::DOUBLE AS annualised_vol_pct,
    count(*) FILTER (pct_change NOT BETWEEN -2 AND 2) AS big_move_days,
    round((100 * big_move_days / nullif(return_days, 0))::DECIMAL(38, 11), 1)::DOUBLE
        AS pct_big_days,
    round((100 * min(close_price / running_peak - 1))::DECIMAL(38, 11), 1)::DOUBLE
        AS max_drawdown_pct
FROM daily_fact JOIN drawdown_series USING (symbol, trade_date, close_price)
GROUP BY symbol

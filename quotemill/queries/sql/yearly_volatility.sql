-- Volatility per year.
SELECT symbol, year(trade_date)::INT AS year, count(pct_change) AS trading_days,
    round(stddev_samp(pct_change)::DECIMAL(38, 11), 3)::DOUBLE AS daily_vol_pct,
    round(sqrt(252 * var_samp(pct_change))::DECIMAL(38, 11), 1)::DOUBLE AS annualised_vol_pct
FROM daily_fact
GROUP BY symbol, year(trade_date)
HAVING trading_days > 0

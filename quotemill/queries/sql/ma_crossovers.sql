-- The bars on which the moving averages cross.
SELECT symbol, trade_date, close_price,
    round(ma7_close::DECIMAL(38, 8), 2)::DOUBLE AS ma7,
    round(ma30_close::DECIMAL(38, 8), 2)::DOUBLE AS ma30,
    if(gap > 0, 'GOLDEN_CROSS (bullish)', 'DEATH_CROSS (bearish)') AS signal
FROM (SELECT *, sign(ma7_close - ma30_close) AS gap FROM daily_fact)
QUALIFY gap <> 0 AND gap <> lag(gap) OVER (PARTITION BY symbol ORDER BY trade_date)

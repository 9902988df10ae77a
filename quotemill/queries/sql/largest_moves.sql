-- The 15 largest moves beyond two percent.
SELECT symbol,
    row_number() OVER (PARTITION BY symbol ORDER BY -abs(pct_change), trade_date)::INT AS move_rank,
    trade_date, close_price, prev_day_close, dod_change, pct_change
FROM daily_fact
WHERE pct_change NOT BETWEEN -2 AND 2
QUALIFY move_rank <= 15

-- The dates of all-time highs and lows.
SELECT symbol, trade_date, 'ALL-TIME HIGH' AS event_type, close_price
FROM stage_daily_bars JOIN price_summary USING (symbol)
WHERE close_price = all_time_high
UNION ALL
SELECT symbol, trade_date, 'ALL-TIME LOW', close_price
FROM stage_daily_bars JOIN price_summary USING (symbol)
WHERE close_price = all_time_low

-- The size of each table.
SELECT 'raw' AS layer, 'raw_bars' AS table_name, count(*) AS row_count FROM delivered_bars
UNION ALL SELECT 'raw', 'raw_macro', count(*) FROM delivered_macro
UNION ALL SELECT 'raw', 'quote_sheets', count(*) FROM quote_sheets
UNION ALL SELECT 'raw', 'number_export_lines', count(*) FROM export_cells
UNION ALL SELECT 'staging', 'daily_bars', count(*) FROM stage_daily_bars
UNION ALL SELECT 'staging', 'monthly_bar_counts', count(*) FROM monthly_summary
UNION ALL SELECT 'clean', 'clean_closes', count(*) FROM clean_closes
UNION ALL SELECT 'clean', 'clean_macro_observations', count(*) FROM clean_macro_observations
UNION ALL SELECT 'clean', 'monthly_price_stats', count(*) FROM monthly_price_stats
UNION ALL SELECT 'clean', 'monthly_macro_stats', count(*) FROM monthly_macro_stats
UNION ALL SELECT 'clean', 'annual_supply', count(*) FROM annual_supply
UNION ALL SELECT 'clean', 'monthly_supply', count(*) FROM monthly_supply
UNION ALL SELECT 'clean', 'event_calendar', count(*) FROM market_events
UNION ALL SELECT 'clean', 'sheet_days', count(*) FROM sheet_days
UNION ALL SELECT 'clean', 'sheet_quotes_long', count(*) FROM sheet_quotes_long
UNION ALL SELECT 'analytics', 'daily_fact', count(*) FROM daily_fact

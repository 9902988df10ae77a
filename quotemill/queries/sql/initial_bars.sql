-- Staging as the loads before 2015 left it.
SELECT * FROM ranked_bar_versions
WHERE loaded_at < TIMESTAMP '2015-01-01'
QUALIFY place = min(place) OVER (PARTITION BY symbol, trade_date)

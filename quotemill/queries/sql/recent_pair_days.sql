-- The latest 90 days of each pair.
SELECT pair_id, trade_date,
    row_number() OVER (PARTITION BY pair_id ORDER BY trade_date DESC)::INT AS recency,
    * EXCLUDE (pair_id, trade_date, year, year_month)
FROM daily_pair_view
QUALIFY recency <= 90

-- Impossible and unchanged values per quote column.
SELECT symbol, series, count(*) AS sheet_days,
    count(*) FILTER (quote_value <= 0) AS non_positive_days,
    count(*) FILTER (quote_value = 0) AS zero_days,
    count(*) FILTER (quote_value = earlier) AS unchanged_days,
    unchanged_days / nullif(count(*) - 1, 0) AS unchanged_share
FROM (
    SELECT *, lag(quote_value) OVER (PARTITION BY symbol, series ORDER BY quote_date) AS earlier
    FROM unrepaired_quotes
)
GROUP BY symbol, series

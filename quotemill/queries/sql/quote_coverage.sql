-- The span and the gaps of each quote series.
SELECT symbol, series, count(*) AS days,
    min(if(quote_value IS NULL, NULL, quote_date)) AS first_date,
    max(if(quote_value IS NULL, NULL, quote_date)) AS last_date,
    count(*) - count(quote_value) AS missing_days,
    (20000 * missing_days + count(*)) // (2 * count(*)) / 100 AS missing_pct
FROM sheet_quotes_long
GROUP BY symbol, series

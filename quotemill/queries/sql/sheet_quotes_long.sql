-- The quotes, with rhodium's zeros as null.
SELECT symbol, quote_date, series,
    if(series = 'rhodium_price' AND quote_value = 0, NULL, quote_value) AS quote_value
FROM unrepaired_quotes

-- The sheet lines with null for NaN and the infinities.
SELECT symbol, line_no, quote_date,
    if(isfinite(COLUMNS('^(.*_price|.*_close)$')), COLUMNS('^(.*_price|.*_close)$'), NULL) AS '\1',
    euro_trend, oil_future_trend
FROM delivered_sheets

-- The lower triangle of the return correlations within each sheet.
WITH complete AS (
    SELECT *
    FROM (
        SELECT symbol, quote_date, series, quote_value FROM sheet_quotes_long
        UNION ALL
        SELECT symbol, trade_date, 'close_price', close_price FROM stage_daily_bars
    )
    WHERE quote_value > 0 AND series <> 'rhodium_price'
    QUALIFY count(*) OVER (PARTITION BY symbol, quote_date) = 10
), moves AS (
    SELECT *,
        quote_value / lag(quote_value) OVER (PARTITION BY symbol, series ORDER BY quote_date) - 1
            AS x
    FROM complete
)
SELECT symbol, a.series AS series_a, b.series AS series_b, count(*) AS return_days,
    if(min(a.x) < max(a.x) AND min(b.x) < max(b.x), corr(a.x, b.x), NULL) AS correlation
FROM moves a JOIN moves b USING (symbol, quote_date)
WHERE a.series >= b.series AND a.x IS NOT NULL
GROUP BY ALL

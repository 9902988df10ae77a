-- The lower triangle of each basket's return correlations.
SELECT basket_id, a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS return_days,
    if(min(a.return_pct) < max(a.return_pct) AND min(b.return_pct) < max(b.return_pct),
        corr(a.return_pct, b.return_pct), NULL) AS correlation
FROM basket_returns a JOIN basket_returns b USING (basket_id, trade_date)
WHERE a.symbol >= b.symbol AND a.return_pct IS NOT NULL
GROUP BY ALL

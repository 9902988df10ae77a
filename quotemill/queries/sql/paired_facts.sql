-- Each fact row of a pair's leg a, beside that of leg b if there is one.
SELECT pair_id, a.trade_date, a.year, a.year_month,
    a.close_price AS a_close, b.close_price AS b_close,
    a.ma30_close AS a_ma30, b.ma30_close AS b_ma30,
    a.pct_change AS a_pct_change, b.pct_change AS b_pct_change,
    a.trade_volume AS a_volume, b.trade_volume AS b_volume
FROM asset_pairs
JOIN daily_fact a ON a.symbol = symbol_a
LEFT JOIN daily_fact b ON b.symbol = symbol_b AND b.trade_date = a.trade_date

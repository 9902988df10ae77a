-- Both legs with macro series and production per month.
SELECT pair_id, a.month_start,
    a.avg_close AS a_avg, a.volatility AS a_volatility, a.total_volume AS a_volume,
    b.avg_close AS b_avg, b.volatility AS b_volatility, b.total_volume AS b_volume,
    d.mean_value AS dxy, c.closing_value AS cpi, v.mean_value AS vix,
    v.sd_value AS vix_vol_of_vol, v.high_value AS vix_high, v.low_value AS vix_low,
    production, granularity, dxy + vix IS NOT NULL AS in_overlap_window
FROM asset_pairs
JOIN monthly_price_stats a ON a.symbol = symbol_a
JOIN monthly_price_stats b ON b.symbol = symbol_b AND b.month_start = a.month_start
LEFT JOIN monthly_macro_stats d ON d.series = dxy_series AND d.month_start = a.month_start
LEFT JOIN monthly_macro_stats c ON c.series = cpi_series AND c.month_start = a.month_start
LEFT JOIN monthly_macro_stats v ON v.series = vix_series AND v.month_start = a.month_start
LEFT JOIN monthly_supply s ON s.file_name = supply_file AND s.month_start = a.month_start

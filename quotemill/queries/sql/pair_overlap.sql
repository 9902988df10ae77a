-- What each pair's series have in common.
WITH shared AS (
    SELECT pair_id, count(*) AS shared_days
    FROM asset_pairs
    JOIN clean_closes a ON a.symbol = symbol_a
    JOIN clean_closes b ON b.symbol = symbol_b AND b.trade_date = a.trade_date
    GROUP BY pair_id
), starts AS (
    SELECT pair_id, [
        (SELECT min(month_start) FROM monthly_price_stats WHERE symbol = symbol_a),
        (SELECT min(month_start) FROM monthly_price_stats WHERE symbol = symbol_b),
        (SELECT min(month_start) FROM monthly_macro_stats WHERE series = dxy_series),
        (SELECT min(month_start) FROM monthly_macro_stats WHERE series = vix_series)] AS firsts
    FROM asset_pairs
)
SELECT pair_id, coalesce(shared_days, 0) AS shared_days, count(month_start) AS price_months,
    min(month_start) AS first_month, max(month_start) AS last_month,
    count(dxy) AS dxy_months, count(vix) AS vix_months,
    if(list_count(firsts) = 4, list_max(firsts), NULL) AS overlap_floor
FROM starts LEFT JOIN shared USING (pair_id) LEFT JOIN monthly_panel USING (pair_id)
GROUP BY ALL

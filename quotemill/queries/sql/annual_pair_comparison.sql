-- Both legs' mean price and volume per year.
SELECT pair_id, year(trade_date)::INT AS year,
    round(avg(a_close)::DECIMAL(38, 8), 2)::DOUBLE AS a_avg_price,
    round(avg(b_close)::DECIMAL(38, 8), 2)::DOUBLE AS b_avg_price,
    ((2 * sum(a_volume) + sign(sum(a_volume)) * count(a_volume)) // (2 * count(a_volume)))::BIGINT
        AS a_avg_volume,
    ((2 * sum(b_volume) + sign(sum(b_volume)) * count(b_volume)) // (2 * count(b_volume)))::BIGINT
        AS b_avg_volume
FROM paired_facts
GROUP BY pair_id, year(trade_date)

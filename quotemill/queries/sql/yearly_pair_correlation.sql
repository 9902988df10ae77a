-- The correlation of the legs' closes and moves per year.
WITH years AS (
    SELECT pair_id, year(trade_date)::INT AS year, count(*) AS paired_days,
        if(count(DISTINCT a_close) > 1 AND count(DISTINCT b_close) > 1,
            corr(a_close, b_close), NULL)::DECIMAL(38, 12) AS closes,
        if(count(DISTINCT a_pct_change) FILTER (b_pct_change IS NOT NULL) > 1
                AND count(DISTINCT b_pct_change) FILTER (a_pct_change IS NOT NULL) > 1,
            corr(a_pct_change, b_pct_change), NULL)::DECIMAL(38, 12) AS moves
    FROM paired_facts
    WHERE b_close IS NOT NULL
    GROUP BY pair_id, year(trade_date)
)
SELECT pair_id, year, paired_days,
    round(closes, 3)::DOUBLE AS price_correlation,
    round(moves, 3)::DOUBLE AS return_correlation,
    if(moves > 0.2, if(moves > 0.5, 'STRONG POSITIVE', 'MODERATE POSITIVE'),
        if(moves < -0.2, 'NEGATIVE', 'WEAK / NONE')) AS relationship
FROM years

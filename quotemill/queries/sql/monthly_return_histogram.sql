-- Monthly returns counted in 25 bins per pair.
WITH moves AS (
    SELECT pair_id, unnest(['a', 'b']) AS leg, unnest([a_return_pct, b_return_pct]) AS x
    FROM market_signals
)
SELECT pair_id, leg,
    if(range_high = range_low, 1,
        least(25, 1 + floor(round(25 * (x - range_low) / (range_high - range_low), 11)))
    )::INT AS bin_no,
    count(*) AS months, range_low, range_high
FROM moves
JOIN (SELECT pair_id, min(x) AS range_low, max(x) AS range_high FROM moves GROUP BY ALL)
    USING (pair_id)
WHERE x IS NOT NULL
GROUP BY ALL

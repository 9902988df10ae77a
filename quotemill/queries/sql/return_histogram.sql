-- Returns counted in 80 bins per basket.
SELECT basket_id, symbol,
    if(range_high = range_low, 1,
        least(80, 1 + floor(round(80 * (return_pct - range_low) / (range_high - range_low), 11)))
    )::INT AS bin_no,
    count(*) AS return_days, range_low, range_high
FROM (
    SELECT *, min(return_pct) OVER basket AS range_low, max(return_pct) OVER basket AS range_high
    FROM basket_returns
    WHERE return_pct IS NOT NULL
    WINDOW basket AS (PARTITION BY basket_id)
)
GROUP BY ALL

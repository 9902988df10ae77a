-- The range of each pair's rolling correlation.
SELECT pair_id, count(correlation) AS windows, avg(correlation) AS mean_corr,
    min(correlation) AS min_corr, max(correlation) AS max_corr,
    avg((round(correlation, 12) < 0)::INT) AS negative_share
FROM rolling_return_correlation
GROUP BY pair_id

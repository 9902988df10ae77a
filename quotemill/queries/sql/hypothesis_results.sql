-- All six tests of every pair.
WITH wanted AS (
    SELECT pair_id, 'H' || unnest(range(1, 7)) AS hypothesis_id FROM asset_pairs
), sides AS (
    SELECT pair_id, hypothesis_id, in_a, count(*) AS n, avg(y) AS mean,
        if(var_samp(y) < 1e-22, 0, var_samp(y)) / count(*) AS squared_error
    FROM split_samples
    GROUP BY ALL
), points AS (
    SELECT pair_id, unnest(['H5', 'H6']) AS hypothesis_id, a_return_pct AS y,
        unnest([vix_change, dxy_change_pct]) AS x
    FROM market_signals
), fits AS (
    SELECT pair_id, hypothesis_id, count(*) AS n,
        if(stddev_pop(x) > 1e-11, regr_slope(y, x), NULL) AS slope,
        if(stddev_pop(x) > 1e-11 AND stddev_pop(y) > 1e-11, corr(y, x), NULL) AS r
    FROM points
    WHERE x + y IS NOT NULL
    GROUP BY ALL
), tested AS (
    SELECT pair_id, hypothesis_id, a.n AS n_a, b.n AS n_b, a.mean - b.mean AS effect,
        (a.mean - b.mean) / nullif(a.squared_error + b.squared_error, 0) ** 0.5 AS t
    FROM wanted
    LEFT JOIN (FROM sides WHERE in_a) a USING (pair_id, hypothesis_id)
    LEFT JOIN (FROM sides WHERE NOT in_a) b USING (pair_id, hypothesis_id)
    WHERE hypothesis_id <= 'H4'
    UNION ALL
    SELECT pair_id, hypothesis_id, coalesce(n, 0), NULL, slope,
        if(n >= 3 AND 1 - r * r >= 1e-12, r * ((n - 2) / (1 - r * r)) ** 0.5, NULL)
    FROM wanted LEFT JOIN fits USING (pair_id, hypothesis_id)
    WHERE hypothesis_id > 'H4'
), scored AS (
    -- The constants of Abramowitz and Stegun, formula 26.2.17.
    SELECT *, sqrt(2 / pi()) * exp(-t * t / 2) * list_sum(list_transform(
        [0.319381530, -0.356563782, 1.781477937, -1.821255978, 1.330274429],
        lambda b, i: b / (1 + 0.2316419 * abs(t)) ** i)) AS p
    FROM tested
)
SELECT pair_id, hypothesis_id, n_a, n_b,
    round(effect::DECIMAL(38, 12), 4)::DOUBLE AS effect,
    round(t::DECIMAL(38, 12), 4)::DOUBLE AS test_statistic,
    round(p, 4) AS p_value,
    if(p < 0.05, 'REJECT H0', 'fail to reject H0') AS verdict_95
FROM scored

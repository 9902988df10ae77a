-- The results with their power and a sentence each.
SELECT *,
    if(hypothesis_id = 'H3', 'annual', 'monthly') AS grain,
    list_min([n_a, n_b]) AS min_n,
    if(min_n >= 15, if(min_n >= 30, 'ADEQUATE', 'LOW POWER'), 'VERY LOW POWER') AS power_flag,
    'The effect is ' || if(verdict_95 = 'REJECT H0', '', 'not ')
        || 'significant at the 5% level (n = ' || min_n || ')'
        || if(grain = 'annual', '; annual data is sparse, so use caution.', '.') AS readout
FROM hypothesis_results

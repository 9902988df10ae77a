-- Advice per pair and hypothesis.
SELECT pair_id, hypothesis_id[2:]::INT AS rec_id, hypothesis_id AS evidence, theme,
    readout AS finding,
    if(verdict_95 = 'REJECT H0', if(min_n >= 30, 'HIGH', 'MODERATE (underpowered)'),
        'LOW (no significant effect)') AS confidence,
    if(verdict_95 = 'REJECT H0', action_if_rejected, action_otherwise) AS recommended_action,
    power_flag, p_value
FROM hypothesis_scorecard LEFT JOIN advice_rules USING (hypothesis_id)

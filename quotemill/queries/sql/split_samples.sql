-- The values of the four two-group hypotheses, with their group.
SELECT pair_id, 'H1' AS hypothesis_id, a_return_pct AS y, dxy_change_pct < 0 AS in_a
FROM market_signals
WHERE a_return_pct + dxy_change_pct IS NOT NULL
UNION ALL
SELECT pair_id, 'H2', a_return_pct,
    round(inflation_yoy_pct - avg(inflation_yoy_pct) OVER (PARTITION BY pair_id), 11) >= 0
FROM market_signals
WHERE a_return_pct + inflation_yoy_pct IS NOT NULL
UNION ALL
SELECT pair_id, 'H3', b_return_pct, production_change < 0
FROM annual_supply_panel
WHERE production_change <> 0
UNION ALL
SELECT pair_id, 'H4', a_return_pct, vix_regime = 'stressed'
FROM market_signals
WHERE a_return_pct IS NOT NULL AND vix_regime <> 'neutral'

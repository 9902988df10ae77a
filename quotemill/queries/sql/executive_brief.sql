-- Fourteen lines per pair.
WITH latest AS (
    SELECT DISTINCT ON (pair_id) pair_id, vix_regime,
        round(a_avg)::BIGINT AS a_price, round(b_avg)::BIGINT AS b_price,
        round(inflation_yoy_pct::DECIMAL(38, 11), 1) AS inflation
    FROM asset_pairs LEFT JOIN market_signals USING (pair_id)
    ORDER BY month_start DESC
), lines AS (
    SELECT pair_id, 1 AS ord, 0 AS rec_id, 'CONTEXT' AS section,
        min(month_start) AS first_month, max(month_start) AS last_month,
        count(month_start) AS months,
        format('Both legs have prices in {} months, from {} to {}.', count(month_start),
            coalesce(first_month::TEXT, 'n/a'), coalesce(last_month::TEXT, 'n/a')) AS detail
    FROM asset_pairs LEFT JOIN market_signals USING (pair_id)
    GROUP BY pair_id
    UNION ALL BY NAME
    SELECT pair_id, 2 AS ord, 0 AS rec_id, 'KPI' AS section,
        a_price::DOUBLE AS a_price, b_price::DOUBLE AS b_price, vix_regime,
        inflation::DOUBLE AS inflation_yoy_pct,
        format('Latest month: leg a at {}, leg b at {}, market regime {}, yearly inflation (%) {}.',
            coalesce(a_price::TEXT, 'n/a'), coalesce(b_price::TEXT, 'n/a'),
            coalesce(vix_regime, 'n/a'), coalesce(inflation::TEXT, 'n/a')) AS detail
    FROM latest
    UNION ALL BY NAME
    SELECT pair_id, 3 AS ord, rec_id, 'FINDING' AS section, theme, finding AS detail
    FROM recommendations
    UNION ALL BY NAME
    SELECT pair_id, 4 AS ord, rec_id, 'RECOMMENDATION' AS section, theme, confidence,
        recommended_action, recommended_action AS detail
    FROM recommendations
)
SELECT * EXCLUDE (detail), detail FROM lines

-- One scorecard row per symbol.
WITH bars AS (
    SELECT symbol, count(*) AS bar_days, count(*) - count(trade_volume) AS unknown_volumes
    FROM stage_daily_bars
    GROUP BY symbol
), findings AS (
    SELECT symbol, histogram(finding) AS found FROM bar_audit_findings GROUP BY symbol
), quotes AS (
    SELECT symbol, sum(non_positive_days)::BIGINT AS non_positive_quotes,
        max(zero_days) FILTER (series = 'rhodium_price') AS rhodium_repairs
    FROM stale_quote_scan
    GROUP BY symbol
), sources AS (
    SELECT symbol_a AS symbol, sum(opposite_days)::BIGINT AS opposite_days
    FROM cross_source_agreement JOIN asset_pairs USING (pair_id)
    GROUP BY symbol_a
)
SELECT symbol, coalesce(bar_days, 0) AS bar_days, coalesce(unknown_volumes, 0) AS unknown_volumes,
    coalesce(found['HIGH_TOO_LOW'], 0)::BIGINT AS bad_highs,
    coalesce(found['WEEKEND'], 0)::BIGINT AS weekend_days,
    coalesce(found['GAP'], 0)::BIGINT AS calendar_gaps,
    empty_cells, duplicate_rows, non_positive_quotes, rhodium_repairs, opposite_days
FROM (SELECT symbol FROM delivered_bars UNION SELECT symbol FROM delivered_sheets)
LEFT JOIN bars USING (symbol)
LEFT JOIN findings USING (symbol)
LEFT JOIN sheet_audit USING (symbol)
LEFT JOIN quotes USING (symbol)
LEFT JOIN sources USING (symbol)

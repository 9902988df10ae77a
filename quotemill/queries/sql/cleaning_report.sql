-- What cleaning kept of each dataset.
WITH delivered AS (
    SELECT 'price' AS kind, symbol AS dataset, count(*) AS raw_rows FROM delivered_bars GROUP BY ALL
    UNION ALL
    SELECT 'macro', series, count(*) FROM delivered_macro GROUP BY ALL
    UNION ALL
    SELECT 'supply', file_name, count(line_no)
    FROM supply_exports LEFT JOIN export_cells USING (file_name)
    GROUP BY ALL
), kept AS (
    SELECT 'price' AS kind, symbol AS dataset, trade_date AS dated, is_outlier FROM clean_closes
    UNION ALL
    SELECT 'macro', series, obs_date, false FROM clean_macro_observations
    UNION ALL
    SELECT 'supply', file_name, month_start, false FROM monthly_supply
)
SELECT kind, dataset, raw_rows, count(dated) AS clean_rows,
    count(DISTINCT date_trunc('month', dated)) AS clean_months,
    if(kind = 'supply', NULL, raw_rows - count(dated)) AS dropped_rows,
    count(*) FILTER (is_outlier) AS flagged_outliers,
    min(dated) AS first_date, max(dated) AS last_date
FROM delivered LEFT JOIN kept USING (kind, dataset)
GROUP BY kind, dataset, raw_rows

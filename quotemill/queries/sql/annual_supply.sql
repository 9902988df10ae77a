-- The largest production per file and year, from any layout.
SELECT file_name, obs_year, max(production) AS production
FROM (
    FROM supply_years_across
    UNION ALL BY NAME FROM supply_year_value_pairs
    UNION ALL BY NAME FROM supply_named_column
)
GROUP BY ALL

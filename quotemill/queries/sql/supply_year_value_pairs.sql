-- Production from exports with alternating years and amounts.
WITH chosen AS (
    SELECT DISTINCT ON (file_name) *
    FROM export_cells
    WHERE layout = 'pairs' AND line_text ILIKE '%world%'
    ORDER BY line_no DESC
), readings AS (
    SELECT file_name, unnest(as_years[1:-1:2]) AS obs_year, unnest(as_amounts[2:-1:2]) AS amount
    FROM chosen
    WHERE line_no >= 6
)
SELECT file_name, obs_year, max(amount) AS production
FROM readings
WHERE obs_year IS NOT NULL AND amount IS NOT NULL
GROUP BY ALL

-- Production from exports with years across.
WITH headers AS (
    SELECT DISTINCT ON (file_name) file_name, line_no, as_years
    FROM export_cells
    WHERE layout = 'across'
    ORDER BY list_count(as_years) DESC, line_no
), readings AS (
    SELECT file_name, unnest(h.as_years) AS obs_year, unnest(l.as_amounts) AS amount
    FROM export_cells l JOIN headers h USING (file_name)
    WHERE l.line_no > h.line_no AND list_filter(cells,
        lambda c: NOT regexp_full_match(c, '(-?\d[\d.,]*)?'))[1] ILIKE '%world%'
)
SELECT file_name, obs_year, max(amount) AS production
FROM readings
WHERE obs_year IS NOT NULL AND amount IS NOT NULL
GROUP BY ALL

-- Production from exports with a column per series.
WITH headings AS (
    SELECT DISTINCT ON (file_name, cells[1]) file_name, cells[1] AS title, line_no,
        list_position(cells, 'Output, World') AS place
    FROM export_cells
    WHERE layout = 'down' AND line_no <= 10
    ORDER BY line_no DESC
)
SELECT file_name, l.line_no, as_years[1] AS obs_year, as_amounts[n.place] AS production
FROM export_cells l JOIN headings n USING (file_name) JOIN headings f USING (file_name)
WHERE n.title = 'Series Name' AND f.title = 'Frequency' AND l.line_no > f.line_no
    AND obs_year IS NOT NULL AND production IS NOT NULL

-- The lines of supply exports with their cells, also read as years and as amounts.
WITH lines AS (
    SELECT file_name, layout, len(parts) AS pieces, unnest(parts) AS line_text,
        generate_subscripts(parts, 1)::BIGINT AS line_no
    FROM (SELECT *, regexp_split_to_array(body, '\r?\n') AS parts FROM supply_exports)
), split AS (
    SELECT * EXCLUDE (pieces),
        if(len(string_split(line_text, '"')) % 2 = 0, [], list_transform(
            string_split(array_to_string(list_transform(string_split(line_text, '"'),
                lambda piece, i: if(i % 2 = 0, replace(piece, ',', chr(1)), piece)), '"'), ','),
            lambda c: replace(regexp_replace(trim(c, ' '), '^"(.*)"$', '\1', 's'), chr(1), ',')
        )) AS cells
    FROM lines
    WHERE line_no < pieces OR line_text <> ''
)
SELECT *,
    list_transform(cells,
        lambda c: if(regexp_full_match(c, '[1-9]\d{3}'), try_cast(c AS INT), NULL)) AS as_years,
    list_transform(cells,
        lambda c: if(regexp_full_match(replace(c, ',', ''), ' *[+-]?(\d+\.?\d*|\.\d+) *'),
            try_cast(replace(c, ',', '') AS DECIMAL(14, 4))::DOUBLE, NULL)) AS as_amounts
FROM split

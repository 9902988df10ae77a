-- Empty cells, repeated lines and the agreement of the trend flags.
WITH lines AS (
    SELECT * EXCLUDE (line_no) FROM finite_sheets
), hygiene AS (
    SELECT symbol, count(*) AS total_rows,
        sum(13 - (coalesce(quote_date, '') <> '')::INT
            - list_count(list_value(*COLUMNS('_price$|_close$|_trend$'))))::BIGINT AS empty_cells,
        count(*) - count(DISTINCT lines) AS duplicate_rows
    FROM lines
    GROUP BY symbol
), flags AS (
    SELECT symbol, euro_trend, oil_future_trend,
        coalesce(euro_price > lag(euro_price) OVER by_day, false)::INT AS euro_rose,
        coalesce(oil_future_price > lag(oil_future_price) OVER by_day, false)::INT AS oil_rose
    FROM sheet_days
    WINDOW by_day AS (PARTITION BY symbol ORDER BY quote_date)
    QUALIFY row_number() OVER by_day > 1
)
SELECT hygiene.*,
    count(*) FILTER (euro_trend = euro_rose) / nullif(count(euro_rose), 0) AS euro_agreement,
    count(*) FILTER (oil_future_trend = oil_rose) / nullif(count(oil_rose), 0) AS oil_agreement
FROM hygiene LEFT JOIN flags USING (symbol)
GROUP BY ALL

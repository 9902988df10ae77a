-- Leg b's yearly mean beside production.
WITH yearly AS (
    SELECT symbol, year(trade_date) AS traded_in, avg(close_price) AS b_avg
    FROM clean_closes
    GROUP BY ALL
)
SELECT pair_id, obs_year, b_avg, production,
    100 * (b_avg / lag(b_avg) OVER by_year - 1) AS b_return_pct,
    (production - lag(production) OVER by_year)::DECIMAL(18, 4)::DOUBLE AS production_change
FROM asset_pairs
JOIN yearly ON symbol = symbol_b
JOIN annual_supply ON file_name = supply_file AND obs_year = traded_in
WINDOW by_year AS (PARTITION BY pair_id ORDER BY obs_year)

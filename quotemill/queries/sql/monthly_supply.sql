-- Annual production repeated for each month.
SELECT file_name, make_date(obs_year, unnest(range(1, 13)), 1) AS month_start, production,
    'ANNUAL_FFILL' AS granularity
FROM annual_supply

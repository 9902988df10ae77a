-- The years of each export.
SELECT file_name, min(obs_year) AS first_year, max(obs_year) AS last_year, count(*) AS years,
    round(avg(production)::DECIMAL(38, 7), 1)::DOUBLE AS mean_production
FROM annual_supply
GROUP BY file_name

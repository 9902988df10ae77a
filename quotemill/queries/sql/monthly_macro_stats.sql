-- Macro observations reduced to months.
SELECT series, date_trunc('month', obs_date)::DATE AS month_start,
    count(*) AS obs_days,
    avg(obs_value) AS mean_value,
    last(obs_value ORDER BY obs_date)::DOUBLE AS closing_value,
    stddev_samp(obs_value) AS sd_value,
    max(obs_value)::DOUBLE AS high_value,
    min(obs_value)::DOUBLE AS low_value
FROM clean_macro_observations
GROUP BY ALL

-- The latest readable revision of each observation.
WITH typed AS (
    SELECT series, loaded_at, file_name,
        try_strptime(trim(obs_date, ' '), '%Y-%m-%d')::DATE AS obs_date,
        try_cast(try_cast(obs_value AS DECIMAL(18, 4)) AS DECIMAL(14, 4)) AS obs_value
    FROM delivered_macro
    WHERE regexp_full_match(obs_date, ' *\d{4}-\d\d?-\d\d? *') AND NOT contains(obs_date, '0000')
        AND regexp_full_match(obs_value, ' *[+-]?(\d+\.?\d*|\.\d+) *')
)
SELECT DISTINCT ON (series, obs_date) series, obs_date, obs_value
FROM typed
WHERE obs_date IS NOT NULL AND obs_value IS NOT NULL
ORDER BY loaded_at DESC, file_name DESC, obs_value DESC

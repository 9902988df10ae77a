-- The rating of every run.
SELECT run_id, count(*) AS stages_logged,
    count(*) FILTER (status = 'OK') AS stages_ok,
    count(*) FILTER (status = 'WARN') AS stages_warn,
    count(*) FILTER (status = 'FAIL') AS stages_fail,
    max(logged_at) AS finished_at,
    if(stages_fail = 0, if(stages_warn = 0, 'HEALTHY', 'WARN'), 'FAIL') AS run_status,
    row_number() OVER (ORDER BY max(logged_at) DESC, run_id DESC) = 1 AS is_latest
FROM run_log
WHERE run_id IS NOT NULL
GROUP BY run_id

-- The rows of the latest run.
SELECT * EXCLUDE (run_started) FROM run_log
WHERE run_id IN (SELECT run_id FROM run_health WHERE is_latest)

-- The raw layer of bars.
SELECT * EXCLUDE (run_id) FROM raw_bars

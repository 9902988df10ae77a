-- The raw layer of macro observations.
SELECT * EXCLUDE (run_id) FROM raw_macro

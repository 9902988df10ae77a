-- Months of a falling dollar against the rest.
SELECT * EXCLUDE (hypothesis_id) FROM hypothesis_results WHERE hypothesis_id = 'H1'

-- Months of high inflation against months of low.
SELECT * EXCLUDE (hypothesis_id) FROM hypothesis_results WHERE hypothesis_id = 'H2'

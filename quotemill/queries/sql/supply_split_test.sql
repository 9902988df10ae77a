-- Years of falling production against years of rising.
SELECT * EXCLUDE (hypothesis_id) FROM hypothesis_results WHERE hypothesis_id = 'H3'

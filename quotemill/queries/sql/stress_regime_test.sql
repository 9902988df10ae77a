-- Stressed months against calm ones.
SELECT * EXCLUDE (hypothesis_id) FROM hypothesis_results WHERE hypothesis_id = 'H4'

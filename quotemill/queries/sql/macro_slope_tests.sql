-- The slopes on the stress index and on the dollar.
SELECT * EXCLUDE (n_b) FROM hypothesis_results WHERE hypothesis_id IN ('H5', 'H6')

-- The best version of each bar.
SELECT * EXCLUDE (place) FROM ranked_bar_versions WHERE place = 1

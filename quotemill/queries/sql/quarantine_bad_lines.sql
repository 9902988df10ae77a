-- The malformed records.
SELECT file_name, line_no, feed, reason, line_text FROM landed_records WHERE reason IS NOT NULL

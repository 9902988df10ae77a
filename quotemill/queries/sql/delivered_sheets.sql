-- The lines of all research sheets.
SELECT * FROM quote_sheets

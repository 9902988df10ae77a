-- The return between the last closes of consecutive recorded years, halves to even.
SELECT *,
    round_even((1000 * (year_close / previous_close - 1))::DECIMAL(38, 9)::DOUBLE, 0) / 10
        AS return_pct
FROM (
    SELECT symbol, year, year_close,
        lag(year_close) OVER (PARTITION BY symbol ORDER BY year) AS previous_close
    FROM annual_summary
)
WHERE previous_close IS NOT NULL

-- One close per symbol and day, with outliers flagged.
WITH kept AS (
    SELECT symbol, trade_date, lenient_close_price AS close_price, trade_volume, file_name
    FROM exact_bars
    WHERE trade_date IS NOT NULL AND lenient_close_price > 0
    QUALIFY 1 = row_number() OVER (
        PARTITION BY symbol, trade_date
        ORDER BY loaded_at DESC, file_name DESC, lenient_close_price DESC,
            trade_volume DESC NULLS LAST)
), spread AS (
    SELECT symbol, avg(close_price) AS mean, stddev_samp(close_price) AS sd
    FROM kept
    GROUP BY symbol
)
SELECT kept.*,
    coalesce(sd > 0 AND abs(close_price - mean) > 3.000000000001 * sd, false) AS is_outlier
FROM kept JOIN spread USING (symbol)

-- Six checks per symbol.
WITH counts AS (
    SELECT symbol, count(*) AS total_rows, bool_or(low_price > high_price) AS inverted,
        0::BIGINT AS TOTAL_ROW_COUNT,
        count(*) FILTER (date_text IS NULL OR trim(date_text, ' ') = '') AS NULL_OR_BLANK_DATE,
        count(*) - count(DISTINCT [date_text]) AS DUPLICATE_DATES,
        count(*) - count(close_text || volume_text) AS NULL_PRICE_OR_VOLUME,
        count(*) FILTER (close_price <= 0) AS NON_POSITIVE_CLOSE_PRICE,
        count(*) FILTER (low_price > high_price
            OR open_price NOT BETWEEN low_price AND high_price
            OR close_price NOT BETWEEN low_price AND high_price) AS OHLC_LOGIC_VIOLATION
    FROM exact_bars
    GROUP BY symbol
)
SELECT symbol, check_name, issue_count, total_rows,
    (20000 * issue_count + total_rows) // (2 * total_rows) / 100 AS pct_affected,
    CASE WHEN issue_count = 0 THEN 'LOW'
        WHEN check_name = 'NULL_PRICE_OR_VOLUME' THEN 'MEDIUM'
        WHEN check_name = 'OHLC_LOGIC_VIOLATION' AND inverted IS NOT TRUE THEN 'LOW'
        ELSE 'HIGH' END AS severity
FROM counts UNPIVOT (issue_count FOR check_name IN (
    TOTAL_ROW_COUNT, NULL_OR_BLANK_DATE, DUPLICATE_DATES, NULL_PRICE_OR_VOLUME,
    NON_POSITIVE_CLOSE_PRICE, OHLC_LOGIC_VIOLATION))

-- Every raw bar with its date and its numbers as exact decimals.
WITH texts AS (
    SELECT *,
        replace(close_price, ',', '') AS lenient_close_price,
        upper(replace(trim(trade_volume, ' '), ',', '')) AS lots
    FROM delivered_bars
)
SELECT symbol,
    CASE WHEN regexp_full_match(trim(trade_date, ' '), '\d{4}-\d\d?-\d\d?|\d\d?/\d\d?/\d{4}')
            AND NOT contains(trade_date, '0000')
        THEN try_strptime(trim(trade_date, ' '), ['%Y-%m-%d', '%d/%m/%Y', '%m/%d/%Y'])::DATE
    END AS trade_date,
    CASE WHEN regexp_full_match(COLUMNS('^(.*_price|.*_index)$'), ' *[+-]?(\d+\.?\d*|\.\d+) *')
        THEN try_cast(
            try_cast(COLUMNS('^(.*_price|.*_index)$') AS DECIMAL(18, 4)) AS DECIMAL(14, 4))
    END AS '\1',
    try_cast(CASE
        WHEN regexp_full_match(lots, '[+-]?(\d+\.?\d*|\.\d+)') THEN try_cast(lots AS DECIMAL(20, 0))
        WHEN regexp_full_match(lots, '[+-]?(\d+\.?\d*|\.\d+)[KMB]')
            THEN try_cast(lots[:-2] AS DECIMAL(20, 2)) * (1000 ** instr('KMB', lots[-1]))::INT
    END AS DECIMAL(18, 0))::BIGINT AS trade_volume,
    loaded_at, file_name,
    trade_date AS date_text, close_price AS close_text, trade_volume AS volume_text
FROM texts

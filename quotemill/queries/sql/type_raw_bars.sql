-- Every raw bar with typed values.
SELECT symbol, trade_date,
    COLUMNS('^(open|high|low|close)_price$')::DOUBLE,
    trade_volume,
    COLUMNS('_index$|_etf_price$')::DOUBLE,
    loaded_at, file_name
FROM exact_bars

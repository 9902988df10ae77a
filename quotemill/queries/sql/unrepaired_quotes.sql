-- One row per sheet day and quote column.
SELECT symbol, quote_date, series, quote_value
FROM sheet_days UNPIVOT INCLUDE NULLS (quote_value FOR series IN (
    silver_price, platinum_price, rhodium_price, miners_close, sp500_close, dow_jones_close,
    oil_etf_close, usd_index_price, euro_price, oil_future_price))

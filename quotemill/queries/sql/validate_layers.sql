-- Row counts per layer, with the span and the critical nulls of the facts.
SELECT symbol, total_rows AS raw_rows, coalesce(trading_days, 0) AS staging_rows,
    count(f.symbol) AS fact_rows, min(trade_date) AS earliest, max(trade_date) AS latest,
    count(f.symbol) - count(close_price) AS null_close,
    count(f.symbol) - count(trade_date) AS null_date,
    count(f.symbol) - count(trade_volume) AS null_volume,
    count(f.symbol) - count(ma7_close) AS null_ma7,
    count(f.symbol) - count(ma30_close) AS null_ma30
FROM profile_raw_bars
LEFT JOIN price_summary USING (symbol)
LEFT JOIN daily_fact f USING (symbol)
GROUP BY ALL

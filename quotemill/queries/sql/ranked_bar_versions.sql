-- The valid versions of each bar, numbered from the best.
SELECT *, row_number() OVER (
    PARTITION BY symbol, trade_date
    ORDER BY loaded_at DESC, file_name DESC, close_price DESC, open_price DESC NULLS LAST,
        high_price DESC, low_price DESC, trade_volume DESC NULLS LAST,
        sp500_index DESC NULLS LAST, dow_jones_index DESC NULLS LAST, usd_index DESC NULLS LAST,
        gold_etf_price DESC NULLS LAST, oil_etf_price DESC NULLS LAST
) AS place
FROM valid_bar_versions

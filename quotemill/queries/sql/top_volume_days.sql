-- The ten heaviest of the unusually heavy days.
SELECT symbol,
    row_number() OVER (PARTITION BY symbol ORDER BY -trade_volume, trade_date)::INT AS volume_rank,
    trade_date, close_price, trade_volume, volume_zscore, pct_change
FROM volume_anomalies
WHERE volume_zscore > 0
QUALIFY volume_rank <= 10

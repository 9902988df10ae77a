-- The days whose rounded volume score is beyond 2.
WITH usual AS (
    SELECT symbol, avg(trade_volume) AS mean, stddev_samp(trade_volume) AS sd
    FROM daily_fact
    GROUP BY symbol
    HAVING min(trade_volume) < max(trade_volume)
)
SELECT symbol, trade_date, close_price, trade_volume,
    round(((trade_volume - mean) / nullif(sd, 0))::DECIMAL(38, 11), 2)::DOUBLE AS volume_zscore,
    if(volume_zscore > 0, 'HIGH', 'LOW') || '_VOLUME_EVENT' AS volume_flag,
    pct_change
FROM daily_fact JOIN usual USING (symbol)
WHERE abs(volume_zscore) > 2

-- Mean volume before and during the slump.
SELECT symbol,
    avg(if(trade_date <= DATE '2014-06-30', trade_volume, NULL)) AS volume_before,
    avg(if(trade_date BETWEEN DATE '2014-10-01' AND DATE '2016-03-31', trade_volume, NULL))
        AS volume_during,
    volume_during / nullif(volume_before, 0) - 1 AS relative_change
FROM stage_daily_bars
GROUP BY symbol

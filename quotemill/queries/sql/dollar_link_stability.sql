-- The range of the rolling correlation of returns with the dollar's.
WITH moves AS (
    SELECT symbol, trade_date,
        round(close_price * 10000) / lag(round(close_price * 10000)) OVER by_day - 1 AS x,
        round(usd_index * 10000) / lag(round(usd_index * 10000)) OVER by_day - 1 AS y
    FROM stage_daily_bars
    WHERE usd_index > 0
    WINDOW by_day AS (PARTITION BY symbol ORDER BY trade_date)
), rolling AS (
    SELECT symbol,
        if(min(x) OVER recent < max(x) OVER recent AND min(y) OVER recent < max(y) OVER recent,
            corr(x, y) OVER recent, NULL) AS r
    FROM moves
    WINDOW recent AS (PARTITION BY symbol ORDER BY trade_date ROWS 125 PRECEDING)
    QUALIFY count(x) OVER recent = 126
)
SELECT symbol, count(r) AS windows, avg(r) AS mean_corr, min(r) AS min_corr, max(r) AS max_corr,
    avg((round(r, 12) < 0)::INT) AS negative_share
FROM rolling
GROUP BY symbol

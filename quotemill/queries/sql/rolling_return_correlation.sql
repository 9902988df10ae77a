-- The correlation of the legs' last 126 returns.
WITH moves AS (
    SELECT pair_id, trade_date,
        round(a_close * 10000) / lag(round(a_close * 10000)) OVER by_day - 1 AS x,
        round(b_close * 10000) / lag(round(b_close * 10000)) OVER by_day - 1 AS y
    FROM paired_facts
    WHERE b_close IS NOT NULL
    WINDOW by_day AS (PARTITION BY pair_id ORDER BY trade_date)
)
SELECT pair_id, trade_date,
    if(min(x) OVER recent < max(x) OVER recent AND min(y) OVER recent < max(y) OVER recent,
        corr(x, y) OVER recent, NULL) AS correlation
FROM moves
WINDOW recent AS (PARTITION BY pair_id ORDER BY trade_date ROWS 125 PRECEDING)
QUALIFY count(x) OVER recent = 126

-- The correlation of the legs' closes per era.
SELECT pair_id,
    CASE WHEN year IN (2011, 2012, 2013) THEN '2011-2013'
        WHEN year IN (2014, 2015, 2016) THEN '2014-2016'
        ELSE 'other' END AS era,
    count(*) AS paired_days,
    round(if(count(DISTINCT a_close) > 1 AND count(DISTINCT b_close) > 1,
        corr(a_close, b_close), NULL)::DECIMAL(38, 12), 3)::DOUBLE AS correlation
FROM paired_facts
WHERE b_close IS NOT NULL
GROUP BY ALL

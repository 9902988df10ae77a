-- The correlation of the legs' mean prices over 12 rows; null if a leg is constant.
SELECT pair_id, month_start,
    CASE
        WHEN min(a_avg) OVER recent < max(a_avg) OVER recent
            AND min(b_avg) OVER recent < max(b_avg) OVER recent
        THEN corr(a_avg, b_avg) OVER recent
    END AS correlation
FROM monthly_panel
WINDOW recent AS (PARTITION BY pair_id ORDER BY month_start ROWS 11 PRECEDING)
QUALIFY count(*) OVER recent = 12

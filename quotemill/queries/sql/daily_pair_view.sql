-- Both legs per day, with their price ratio.
SELECT * EXCLUDE (a_volume, b_volume),
    (200 * (a_close * 10000)::HUGEINT + (b_close * 10000)::HUGEINT)
        // (2 * (b_close * 10000)::HUGEINT) / 100 AS close_ratio
FROM paired_facts

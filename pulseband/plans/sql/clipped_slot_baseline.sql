-- The values of a slot that are left after each pass that dropped some.
WITH RECURSIVE left_over(country, metric, slot, cents, passes) AS (
    SELECT country, metric, (hour(bucket) * 4 + minute(bucket) // 15)::INT, cents, 0
    FROM (${country_series})
    WHERE value IS NOT NULL
    UNION ALL
    SELECT country, metric, slot, cents, passes + 1
    FROM (
        SELECT *, quantile_cont(cents, 0.25) OVER of_slot AS q1, quantile_cont(cents, 0.75) OVER of_slot AS q3,
               cents BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
        FROM left_over
        WINDOW of_slot AS (PARTITION BY country, metric, slot)
    )
    QUALIFY inside AND NOT bool_and(inside) OVER (PARTITION BY country, metric, slot)
)
SELECT country, metric, slot, passes AS rounds, count(*) AS kept, max(count(*)) OVER of_slot - count(*) AS dropped,
       quantile_cont(cents, 0.25) / 100 AS q1, median(cents) / 100 AS q2, quantile_cont(cents, 0.75) / 100 AS q3
FROM left_over
GROUP BY country, metric, slot, passes
WINDOW of_slot AS (PARTITION BY country, metric, slot)
QUALIFY passes = max(passes) OVER of_slot

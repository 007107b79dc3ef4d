WITH counted AS (
    SELECT *, unnest(range(
        CASE WHEN received_at < TIMESTAMP '2024-01-22 12:07' THEN 1
             WHEN received_at < TIMESTAMP '2024-01-29 18:07' THEN 2
             ELSE 3 END,
        4
    ))::INT AS slice
    FROM (${actions})
),
after_each_load AS (
    SELECT *, lag(slice) OVER loads IS NULL OR value IS DISTINCT FROM lag(value) OVER loads AS changed
    FROM (${series_of_counted})
    WINDOW loads AS (PARTITION BY metric, bucket ORDER BY slice)
)
SELECT metric, bucket, max(value) FILTER (slice = 3) AS value, min(slice) AS first_load,
       max(slice) FILTER (changed) AS changed_load
FROM after_each_load
GROUP BY ALL

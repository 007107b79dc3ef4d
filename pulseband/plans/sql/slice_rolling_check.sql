WITH settings AS (FROM metric_catalog),
counted AS (
    SELECT *, [os, country] AS slice
    FROM (${labelled_actions})
    WHERE bucket >= TIMESTAMP '2024-01-27 18:30:20' AND bucket < TIMESTAMP '2024-01-29 18:00'
),
series AS (${series_of_counted})
SELECT slice[1] AS os, slice[2] AS country, metric, bucket, value, lower_bound, upper_bound, is_anomaly, deviation_pct,
       date_diff('minute', bucket, TIMESTAMP '2024-01-29 18:07') - 15 AS age_minutes
FROM (${rolling_of_series})
QUALIFY bucket = max(bucket) OVER (PARTITION BY slice, metric)

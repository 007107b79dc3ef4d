WITH settings AS (FROM metric_catalog),
series AS (
    FROM (${overall_series})
    WHERE bucket >= TIMESTAMP '2024-01-27 18:30:20' AND bucket < TIMESTAMP '2024-01-29 18:00'
)
SELECT metric, bucket, value, lower_bound, upper_bound, is_anomaly, deviation_pct
FROM (${rolling_of_series})
QUALIFY bucket = max(bucket) OVER (PARTITION BY metric)

WITH counted AS (
    SELECT 1 AS slice, * FROM (${actions}) WHERE received_at < TIMESTAMP '2024-01-22 12:07'
    UNION ALL SELECT 2, * FROM (${actions})
),
series AS (${series_of_counted}),
settings AS (FROM metric_catalog),
written AS (
    SELECT slice, 'seasonal' AS detector, metric, bucket, value FROM (${daily_seasonal_of_series}) WHERE is_anomaly
    UNION ALL SELECT slice, 'rolling', metric, bucket, value FROM (${rolling_of_series}) WHERE is_anomaly
    -- Whether a bucket is live is settled when its check is due, so later rows open and close no earlier notice.
    UNION ALL SELECT unnest([1, 2]), 'outage', source, first_bucket, NULL FROM (${scheduled_outage_notices})
)
SELECT detector, metric, bucket, last(value ORDER BY slice) AS value, min(slice) AS first_revision,
       max(slice) AS last_revision
FROM written
WHERE slice = 2 OR bucket < TIMESTAMP '2024-01-22 12:00'
GROUP BY ALL

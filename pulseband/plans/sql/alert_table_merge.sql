WITH counted AS (
    SELECT 1 AS slice, * FROM (${actions})
    WHERE received_at < TIMESTAMP '2024-01-22 12:07'
    UNION ALL
    SELECT 2, * FROM (${actions})
),
series AS (${series_of_counted}),
passes AS (${daily_seasonal_of_series})
SELECT metric, bucket,
       CASE WHEN raised.value IS NULL THEN 'new' WHEN later.is_anomaly THEN 'confirmed' ELSE 'withdrawn' END AS status,
       raised.value AS first_value, later.value, later.lower_bound, later.upper_bound
FROM (FROM passes WHERE slice = 2) AS later
LEFT JOIN (FROM passes WHERE slice = 1 AND is_anomaly AND bucket < TIMESTAMP '2024-01-22 12:00') AS raised
    USING (metric, bucket)
WHERE raised.is_anomaly OR later.is_anomaly

WITH passes(slice, cutoff) AS (
    VALUES (1, TIMESTAMP '2024-01-22 12:07'), (2, TIMESTAMP '2024-01-22 13:22'), (3, TIMESTAMP '2024-01-29 18:07'),
           (4, TIMESTAMP 'infinity')
),
counted AS (FROM (${actions}) JOIN passes ON received_at < cutoff),
series AS (${series_of_counted}),
alerts AS (
    SELECT slice, metric, bucket, [value, lower_bound, upper_bound] AS figures
    FROM (${daily_seasonal_of_series}) JOIN passes USING (slice)
    WHERE is_anomaly AND bucket + INTERVAL 15 MINUTE <= cutoff
),
changes AS (
    SELECT slice, metric, bucket, coalesce(figures, earlier) AS shown,
           CASE WHEN earlier IS NULL THEN 'raised' WHEN figures IS NULL THEN 'withdrawn' ELSE 'revised' END AS change
    FROM alerts
    FULL JOIN (SELECT slice + 1 AS slice, metric, bucket, figures AS earlier FROM alerts) USING (slice, metric, bucket)
    WHERE slice <= 4 AND figures IS DISTINCT FROM earlier
)
SELECT row_number() OVER (ORDER BY slice, bucket, metric) AS change_number, slice AS pass_number,
       (slice + 1) // 2 AS poll, change, metric, bucket, shown[1] AS value, shown[2] AS lower_bound,
       shown[3] AS upper_bound
FROM changes

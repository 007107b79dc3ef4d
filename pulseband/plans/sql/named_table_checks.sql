WITH moments(load_number, as_of) AS (
    VALUES (1, TIMESTAMP '2024-01-22 12:07'), (2, TIMESTAMP '2024-01-29 18:07'), (3, TIMESTAMP '2024-01-31 00:07')
),
counted AS (SELECT as_of AS slice, * FROM (${loaded_actions}) JOIN moments ON load <= load_number),
so_far AS (FROM (${series_of_counted})),
verdicts AS (
    (WITH series AS (FROM so_far) SELECT 'seasonal' AS detector, * FROM (${checks_of_series}))
    UNION ALL (
        WITH settings AS (FROM metric_catalog),
        series AS (FROM so_far WHERE bucket BETWEEN slice - INTERVAL 171400 SECOND AND slice - INTERVAL 15 MINUTE)
        SELECT 'rolling', slice, metric, bucket, value, lower_bound, upper_bound, is_anomaly, deviation_pct
        FROM (${rolling_of_series})
        QUALIFY bucket = max(bucket) OVER (PARTITION BY slice, metric)
    )
),
sizes AS (
    SELECT load_number, as_of, source, count(time) AS stored_rows, count(DISTINCT time::DATE) AS stored_dates
    FROM counted
    GROUP BY ALL
)
SELECT load_number, detector, metric, as_of, verdicts.* EXCLUDE (detector, metric, as_of), stored_rows, stored_dates
FROM verdicts JOIN sizes USING (as_of)
WHERE (source = 'message') = starts_with(metric, 'message')

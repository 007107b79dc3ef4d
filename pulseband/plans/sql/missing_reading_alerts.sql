WITH settings AS (FROM metric_catalog),
series AS (FROM (${overall_series}) WHERE metric <> 'ctr'),
histories AS (
    SELECT *, hour(bucket) * 4 + minute(bucket) // 15 AS slot, bucket::DATE + days::INT AS band_of
    FROM series, range(1, 10) AS lags(days)
),
bands AS (SELECT *, band_of + to_minutes(15 * slot) AS bucket FROM (${bands_of_histories}))
SELECT metric, bucket, low / 100 AS lower_bound, high / 100 AS upper_bound, readings::INT AS history_values
FROM bands ANTI JOIN series USING (metric, bucket)
WHERE low > 0 AND readings >= 5 AND bucket < TIMESTAMP '2024-01-29 18:00'

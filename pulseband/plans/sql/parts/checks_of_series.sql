-- Seasonal checks for the table `series`, in which `slice` is the time of the check.
WITH settings AS (FROM metric_catalog),
aged AS (
    SELECT *, hour(bucket) * 4 + minute(bucket) // 15 AS slot, time_bucket(INTERVAL 15 MINUTE, slice) - bucket AS age
    FROM series
),
histories AS (SELECT *, 0 AS band_of FROM aged WHERE age > INTERVAL 1 DAY AND age <= INTERVAL 10 DAY)
SELECT slice AS as_of, metric, bucket, value,
       (low + 100 * uplift) / 100 AS lower_bound,
       (high + 100 * uplift) / 100 AS upper_bound,
       NOT (lower_bound < value AND value < upper_bound) AS is_anomaly,
       round_even(100 * abs(2 * cents - low - high - 200 * uplift) / nullif(low + high + 200 * uplift, 0), 0)::BIGINT
           AS deviation_pct
FROM aged JOIN (${bands_of_histories}) USING (slice, metric, slot)
WHERE value IS NOT NULL AND age > INTERVAL 0 HOUR AND age <= INTERVAL 12 HOUR
QUALIFY bucket = max(bucket) OVER (PARTITION BY slice, metric)

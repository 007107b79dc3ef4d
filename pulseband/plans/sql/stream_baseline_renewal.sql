WITH settings AS (FROM metric_catalog),
counted AS (
    FROM (${actions})
    JOIN generate_series(TIMESTAMP '2024-01-02', TIMESTAMP '2024-01-30', INTERVAL 1 DAY) AS versions(slice)
        ON time >= slice - INTERVAL 9 DAY AND time < slice AND received_at < slice + INTERVAL 7 MINUTE
),
histories AS (SELECT *, 0 AS band_of, hour(bucket) * 4 + minute(bucket) // 15 AS slot FROM (${series_of_counted})),
readings AS (
    SELECT * REPLACE (least(bucket::DATE, DATE '2024-01-30')::TIMESTAMP AS slice),
           hour(bucket) * 4 + minute(bucket) // 15 AS slot
    FROM (${on_time_series})
    WHERE value IS NOT NULL
)
SELECT metric, bucket, slice AS valid_from, value,
       (low + 100 * uplift) / 100 AS lower_bound,
       (high + 100 * uplift) / 100 AS upper_bound,
       NOT (lower_bound < value AND value < upper_bound) AS is_anomaly,
       round_even(100 * abs(2 * cents - low - high - 200 * uplift) / nullif(low + high + 200 * uplift, 0), 0)::BIGINT
           AS deviation_pct
FROM readings JOIN (${bands_of_histories}) USING (slice, metric, slot)

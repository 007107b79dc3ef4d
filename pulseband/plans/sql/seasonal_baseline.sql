WITH settings AS (FROM metric_catalog),
histories AS (
    SELECT *, 0 AS band_of, hour(bucket) * 4 + minute(bucket) // 15 AS slot
    FROM (${overall_series})
    WHERE bucket >= TIMESTAMP '2024-01-19 18:00' AND bucket < TIMESTAMP '2024-01-28 18:00'
)
SELECT metric, slot::INT AS slot, readings, q1::DOUBLE / 100 AS q1, q2::DOUBLE / 100 AS q2, q3::DOUBLE / 100 AS q3,
       (low + 100 * uplift) / 100 AS lower_bound, (high + 100 * uplift) / 100 AS upper_bound
FROM (${bands_of_histories})

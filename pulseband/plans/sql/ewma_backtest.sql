WITH RECURSIVE readings AS MATERIALIZED (
    SELECT country, metric, bucket, value, row_number() OVER (PARTITION BY country, metric ORDER BY bucket) AS place
    FROM (${country_series})
    WHERE value IS NOT NULL
),
memory(country, metric, place, mean, variance) AS (
    SELECT country, metric, 2, value, 0::DOUBLE FROM readings WHERE place = 1
    UNION ALL
    SELECT country, metric, place + 1, mean + 0.2 * (value - mean), 0.8 * (variance + 0.2 * (value - mean) ** 2)
    FROM memory JOIN readings USING (country, metric, place)
)
SELECT country, metric, bucket, value, mean AS expected, sqrt(variance) AS spread,
       abs(value - mean) > 3 * spread + 1e-6 AS is_anomaly
FROM memory JOIN readings USING (country, metric, place)

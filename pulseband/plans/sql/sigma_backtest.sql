WITH settings AS (FROM metric_catalog), series AS (${overall_series})
SELECT metric, bucket, value,
       round_even((total - reach) / n, 0) / 100 AS lower_bound,
       round_even((total + reach) / n, 0) / 100 AS upper_bound,
       NOT (lower_bound < value AND value < upper_bound) AS is_anomaly,
       deviation_pct
FROM (
    SELECT metric, bucket, value, deviation_pct, n, total, 3 * sqrt(n * squares - total * total) AS reach
    FROM (${rolling_of_series})
)

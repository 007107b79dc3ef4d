WITH series AS (${overall_series}),
summed AS (
    SELECT metric, bucket, value, low, high,
           sum(2 * cents) OVER last_day AS seen, nullif(sum(low + high) OVER last_day, 0) AS usual
    FROM (${daily_seasonal_of_series})
    WINDOW last_day AS (
        PARTITION BY metric ORDER BY bucket RANGE BETWEEN INTERVAL 1 DAY PRECEDING AND INTERVAL 1 SECOND PRECEDING
    )
)
SELECT metric, bucket, value, coalesce(seen / usual, 1) AS factor,
       round_even(coalesce(low * seen / usual, low), 0) / 100 AS lower_bound,
       round_even(coalesce(high * seen / usual, high), 0) / 100 AS upper_bound,
       NOT (lower_bound < value AND value < upper_bound) AS is_anomaly
FROM summed

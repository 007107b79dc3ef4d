WITH quartiles AS (
    SELECT *, quantile_cont(users * 100, 0.25) OVER earlier AS q1, quantile_cont(users * 100, 0.75) OVER earlier AS q3
    FROM (
        SELECT event_type, time_bucket(INTERVAL 15 MINUTE, ts) AS bucket, count(DISTINCT user_id) AS users
        FROM events
        WHERE ts IS NOT NULL AND event_type IS NOT NULL
        GROUP BY ALL
    )
    WINDOW earlier AS (PARTITION BY event_type ORDER BY bucket ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
)
SELECT event_type, bucket, users,
       round_even(q1 - 1.5 * (q3 - q1), 0) / 100 AS lower_bound,
       round_even(q3 + 1.5 * (q3 - q1), 0) / 100 AS upper_bound,
       NOT (lower_bound < users AND users < upper_bound) AS is_anomaly
FROM quartiles

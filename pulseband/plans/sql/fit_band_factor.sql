WITH readings AS (FROM (${overall_series}) WHERE value IS NOT NULL),
quartiles AS (
    SELECT metric, bucket + to_days(days::INT) AS bucket,
           quantile_cont(cents, 0.25) AS q1, quantile_cont(cents, 0.75) AS q3
    FROM readings, range(1, 10) AS lags(days)
    GROUP BY ALL
    HAVING count(*) >= 5 AND q3 > q1
),
needs AS (
    SELECT metric, hour(bucket)::INT AS hour_of_day, bucket < DATE '2024-01-22' AS trains,
           greatest(q1 - cents, cents - q3, 0) / (q3 - q1) AS need
    FROM readings JOIN quartiles USING (metric, bucket)
),
fitted AS (
    SELECT metric, hour_of_day, count(*) AS train_readings, quantile_cont(need, 0.98) AS k
    FROM needs
    WHERE trains
    GROUP BY ALL
)
SELECT metric, hour_of_day, train_readings, k, count(*) FILTER (NOT trains) AS test_readings,
       count(*) FILTER (NOT trains AND need > k + 1e-9) AS test_alarms
FROM fitted JOIN needs USING (metric, hour_of_day)
GROUP BY ALL

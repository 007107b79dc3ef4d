WITH live AS (
    SELECT DISTINCT source, bucket
    FROM (${actions})
    WHERE received_at < bucket + INTERVAL 22 MINUTE AND bucket <= TIMESTAMP '2024-01-31 05:45'
),
missed AS (
    SELECT source, bucket + to_days(back::INT) AS bucket
    FROM live, range(1, 10) AS days(back)
    GROUP BY 1, 2
    HAVING count(*) >= 5
    EXCEPT FROM live
)
SELECT source, min(bucket) AS first_bucket, min(bucket) + INTERVAL 22 MINUTE AS raised_at,
       resumed + INTERVAL 22 MINUTE AS resolved_at
FROM (SELECT *, (SELECT min(bucket) FROM live WHERE source = missed.source AND bucket > missed.bucket) AS resumed
      FROM missed)
WHERE bucket BETWEEN TIMESTAMP '2024-01-01' AND TIMESTAMP '2024-01-31 05:45'
GROUP BY source, resumed

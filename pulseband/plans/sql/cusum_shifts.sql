WITH RECURSIVE offsets AS MATERIALIZED (
    SELECT metric, bucket, (2 * value - lower_bound - upper_bound) / (upper_bound - lower_bound) AS z,
           row_number() OVER (PARTITION BY metric ORDER BY bucket) AS place
    FROM (${seasonal_backtest})
    WHERE upper_bound > lower_bound
),
sums(metric, place, bucket, up, down, up_since, down_since) AS (
    SELECT metric, 0::BIGINT, bucket, 0::DOUBLE, 0::DOUBLE, bucket, bucket FROM offsets WHERE place = 1
    UNION ALL
    SELECT o.metric, o.place, o.bucket,
           greatest(0, up * kept + z - 0.25), greatest(0, down * kept - z - 0.25),
           if(up * kept > 1e-9, up_since, o.bucket), if(down * kept > 1e-9, down_since, o.bucket)
    FROM (SELECT *, if(greatest(up, down) > 3 + 1e-9, 0, 1) AS kept FROM sums) AS s
    JOIN offsets AS o ON o.metric = s.metric AND o.place = s.place + 1
)
SELECT metric, bucket, if(up > down, 'up', 'down') AS direction, greatest(up, down) AS score,
       if(up > down, up_since, down_since) AS since_bucket
FROM sums
WHERE score > 3 + 1e-9

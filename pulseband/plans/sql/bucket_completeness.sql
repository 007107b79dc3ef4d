SELECT source, bucket, count(*) AS total_rows,
       count(*) FILTER (received_at < bucket + INTERVAL 15 MINUTE) AS by_end,
       count(*) FILTER (received_at < bucket + INTERVAL 22 MINUTE) AS by_7_minutes,
       count(*) FILTER (received_at < bucket + INTERVAL 75 MINUTE) AS by_1_hour,
       list(received_at ORDER BY received_at)[total_rows - total_rows // 100] AS settled_at
FROM (${actions})
WHERE time IS NOT NULL
GROUP BY source, bucket

WITH seen AS (SELECT DISTINCT source, bucket, user_id FROM (${actions}) WHERE time IS NOT NULL),
visits AS (
    SELECT *, lag(bucket) OVER of_user AS previous, lead(bucket) OVER of_user AS following
    FROM seen
    WINDOW of_user AS (PARTITION BY source, user_id ORDER BY bucket)
),
covered AS (
    SELECT source, user_id,
           unnest(range(bucket, least(following, bucket + INTERVAL 1 DAY), INTERVAL 15 MINUTE)) AS bucket
    FROM visits
)
FROM (SELECT source, bucket, count(user_id) AS users_24h FROM covered GROUP BY ALL)
NATURAL JOIN (
    SELECT source, bucket,
           count(user_id) FILTER (previous IS NULL OR previous <= bucket - INTERVAL 1 DAY) AS fresh_users
    FROM visits
    GROUP BY ALL
)

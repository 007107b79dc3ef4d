WITH used AS (
    FROM feed_actions
    WHERE user_id IS NOT NULL AND post_id IS NOT NULL AND received_at <= time + INTERVAL 1 HOUR
)
SELECT time_bucket(INTERVAL 15 MINUTE, l.time) AS bucket, count(*) AS likes,
       count(*) FILTER (v.time IS NULL OR v.time < l.time - INTERVAL 30 MINUTE) AS unmatched
FROM (FROM used WHERE action = 'like') AS l
ASOF LEFT JOIN (FROM used WHERE action = 'view') AS v
    ON v.user_id = l.user_id AND v.post_id = l.post_id AND v.time <= l.time
GROUP BY ALL

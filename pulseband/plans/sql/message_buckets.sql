SELECT time_bucket(INTERVAL 15 MINUTE, time) AS bucket, count(DISTINCT user_id) AS users, count(user_id) AS messages
FROM message_actions
WHERE time IS NOT NULL
GROUP BY bucket

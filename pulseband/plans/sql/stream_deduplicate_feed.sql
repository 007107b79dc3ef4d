SELECT time, user_id, post_id, action, os, country, city, min(received_at) AS received_at
FROM feed_actions
WHERE received_at <= time + INTERVAL 24 HOUR
GROUP BY ALL

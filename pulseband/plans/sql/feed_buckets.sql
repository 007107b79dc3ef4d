SELECT time_bucket(INTERVAL 15 MINUTE, time) AS bucket,
       count(DISTINCT user_id) AS users,
       count(post_id) FILTER (action = 'view') AS views,
       count(post_id) FILTER (action = 'like') AS likes,
       round_even(likes * 10000 / nullif(views, 0), 0) / 100 AS ctr
FROM feed_actions
WHERE time IS NOT NULL
GROUP BY bucket

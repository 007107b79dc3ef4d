SELECT bucket, users - in_messenger AS feed_only, users - in_feed AS message_only,
       in_feed + in_messenger - users AS in_both, users
FROM (
    SELECT bucket,
           count(DISTINCT user_id) AS users,
           count(DISTINCT user_id) FILTER (source = 'feed') AS in_feed,
           count(DISTINCT user_id) FILTER (source = 'message') AS in_messenger
    FROM (${actions})
    WHERE time IS NOT NULL AND user_id IS NOT NULL
    GROUP BY ALL
)

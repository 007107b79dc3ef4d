-- The metrics of the table `counted`: actions with a `slice` column. Values are also given in hundredths.
WITH totals AS (
    SELECT slice, source, bucket,
           count(DISTINCT user_id) AS users,
           count(user_id) AS identified,
           count(post_id) FILTER (action = 'view') AS views,
           count(post_id) FILTER (action = 'like') AS likes
    FROM counted
    WHERE bucket IS NOT NULL
    GROUP BY ALL
)
SELECT *, cents / 100 AS value
FROM (
    SELECT slice, 'feed_users' AS metric, bucket, users * 100::DOUBLE AS cents FROM totals WHERE source = 'feed'
    UNION ALL SELECT slice, 'views', bucket, views * 100 FROM totals WHERE source = 'feed'
    UNION ALL SELECT slice, 'likes', bucket, likes * 100 FROM totals WHERE source = 'feed'
    UNION ALL SELECT slice, 'ctr', bucket, round_even(likes * 10000 / nullif(views, 0), 0)
              FROM totals WHERE source = 'feed'
    UNION ALL SELECT slice, 'message_users', bucket, users * 100 FROM totals WHERE source = 'message'
    UNION ALL SELECT slice, 'messages', bucket, identified * 100 FROM totals WHERE source = 'message'
)

-- What each user had done in a bucket by a run's start, summed up for the ten days before that run.
WITH starts AS (SELECT DISTINCT started_at FROM check_runs WHERE started_at IS NOT NULL),
arrived AS (
    SELECT a.*, s.started_at AS seen_at,
           row_number() OVER (PARTITION BY source, bucket, user_id ORDER BY received_at) = 1 AS is_first
    FROM (${actions}) AS a ASOF JOIN starts AS s ON a.received_at <= s.started_at
),
gains AS (
    SELECT source, bucket, seen_at,
           count(user_id) FILTER (is_first) AS users,
           count(user_id) AS identified,
           count(post_id) FILTER (action = 'view') AS views,
           count(post_id) FILTER (action = 'like') AS likes
    FROM arrived
    GROUP BY ALL
),
known AS (
    SELECT started_at AS slice, source, bucket,
           sum(users)::DOUBLE AS users, sum(identified)::DOUBLE AS identified,
           sum(views)::DOUBLE AS views, sum(likes)::DOUBLE AS likes
    FROM (SELECT started_at, started_at::DATE - unnest(range(11))::INT AS day FROM starts)
    JOIN gains ON bucket::DATE = day AND seen_at <= started_at
    GROUP BY ALL
),
series AS (
    SELECT *, cents / 100 AS value
    FROM (
        SELECT slice, bucket,
               unnest(if(
                   source = 'feed', ['feed_users', 'views', 'likes', 'ctr'], ['message_users', 'messages']
               )) AS metric,
               unnest(if(
                   source = 'feed',
                   [users * 100, views * 100, likes * 100, round_even(likes * 10000 / nullif(views, 0), 0)],
                   [users * 100, identified * 100]
               )) AS cents
        FROM known
    )
)
SELECT run_id, checks.* EXCLUDE (as_of)
FROM (${checks_of_series}) AS checks JOIN check_runs ON started_at = as_of

SELECT os, bucket - to_minutes(15 * quarters) AS window_start,
       count(post_id) FILTER (action = 'view') AS views,
       count(post_id) FILTER (action = 'like') AS likes,
       round_even(likes * 10000 / nullif(views, 0), 0) / 100 AS ctr
FROM (${labelled_actions}), range(4) AS earlier(quarters)
WHERE source = 'feed' AND received_at <= time + INTERVAL 24 HOUR
GROUP BY os, window_start

SELECT source, received_at::DATE AS received_date, count(*) AS total_rows,
       count(*) - count(time) AS null_time,
       count(*) - count(user_id) AS null_user,
       count(*) FILTER (source = 'feed' AND post_id IS NULL) AS null_post,
       count(*) FILTER (source = 'feed' AND (action IN ('view', 'like')) IS NOT TRUE) AS other_action,
       count(*) FILTER (time > received_at) AS timed_ahead,
       count(*) FILTER (received_at > time + INTERVAL 15 MINUTE) AS late_rows,
       count(*) - count(DISTINCT (time, user_id, post_id, action, os, country, city)) AS repeated_rows
FROM (${actions})
GROUP BY source, received_date

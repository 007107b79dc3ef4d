WITH active AS (
    SELECT DISTINCT unnest([source, 'any']) AS source, time::DATE AS day, user_id
    FROM (${actions})
    WHERE time IS NOT NULL AND user_id IS NOT NULL
),
today AS (SELECT *, day = min(day) OVER (PARTITION BY source, user_id) AS is_new FROM active),
yesterday AS (SELECT source, day + 1 AS day, user_id, true AS was_there FROM active)
SELECT source, day, count(is_new) AS users, count(*) FILTER (is_new) AS new_users,
       count(is_new) FILTER (was_there) AS retained_users,
       count(*) FILTER (NOT is_new AND was_there IS NULL) AS returned_users,
       count(*) FILTER (is_new IS NULL) AS lapsed_users
FROM today FULL JOIN yesterday USING (source, day, user_id)
GROUP BY ALL

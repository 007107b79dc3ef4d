-- Both action tables, with each row's bucket.
SELECT *, time_bucket(INTERVAL 15 MINUTE, time) AS bucket
FROM (
    SELECT 'feed' AS source, * FROM feed_actions
    UNION ALL BY NAME
    SELECT 'message' AS source, * FROM message_actions
)

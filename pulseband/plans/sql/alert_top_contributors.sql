WITH contributors AS (
    SELECT action || 's' AS metric, bucket, post_id, NULL::BIGINT AS user_id, count(*) AS actions
    FROM (${actions})
    WHERE action IN ('view', 'like') AND post_id IS NOT NULL
    GROUP BY ALL
    UNION ALL
    SELECT 'messages', bucket, NULL, user_id, count(*)
    FROM (${actions})
    WHERE source = 'message' AND user_id IS NOT NULL
    GROUP BY ALL
)
SELECT metric, bucket,
       row_number() OVER (PARTITION BY metric, bucket ORDER BY actions DESC, post_id, user_id)::INT AS position,
       post_id, user_id, actions, actions / value AS share
FROM contributors JOIN (${seasonal_backtest}) USING (metric, bucket)
WHERE value >= upper_bound
QUALIFY position <= 5

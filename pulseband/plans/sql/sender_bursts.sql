WITH sent AS (
    SELECT time_bucket(INTERVAL 15 MINUTE, time) AS bucket, user_id, count(*) AS messages
    FROM message_actions
    WHERE time IS NOT NULL AND user_id IS NOT NULL
    GROUP BY ALL
),
pooled AS (
    SELECT bucket + to_days(days::INT) AS bucket,
           quantile_cont(messages, 0.25) AS q1, quantile_cont(messages, 0.75) AS q3
    FROM sent, range(1, 10) AS lags(days)
    GROUP BY ALL
)
SELECT bucket, user_id, messages, q3 + 3.5 * (q3 - q1) AS upper_bound,
       messages / sum(messages) OVER (PARTITION BY bucket) AS share
FROM sent JOIN pooled USING (bucket)
QUALIFY messages > upper_bound

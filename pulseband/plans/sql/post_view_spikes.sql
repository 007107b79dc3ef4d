WITH judged AS (
    SELECT *, quantile_cont(views, 0.25) OVER earlier AS q1, quantile_cont(views, 0.75) OVER earlier AS q3,
           sum(views) OVER earlier / 10 AS history_mean
    FROM (
        SELECT post_id, date_trunc('hour', time) AS hour_start, count(*) AS views
        FROM feed_actions
        WHERE action = 'view' AND time IS NOT NULL AND post_id IS NOT NULL
        GROUP BY ALL
    )
    WINDOW earlier AS (PARTITION BY post_id ORDER BY hour_start ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER earlier = 10
)
SELECT post_id, hour_start, views, q3 + 1.5 * (q3 - q1) AS upper_bound, history_mean
FROM judged
WHERE views > upper_bound

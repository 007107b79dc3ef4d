WITH runs(run, as_of) AS (
    VALUES (1, TIMESTAMP '2024-01-28 00:07'), (2, TIMESTAMP '2024-01-29 00:07'), (3, TIMESTAMP '2024-01-29 00:22'),
           (4, TIMESTAMP '2024-01-29 00:37'), (5, TIMESTAMP '2024-01-31 00:07')
),
taken AS (
    SELECT *, CASE WHEN received_at::DATE = DATE '2024-01-22' THEN 3
                   WHEN received_at < DATE '2024-01-28' THEN 1
                   WHEN received_at < DATE '2024-01-29' THEN 2
                   ELSE 5 END AS taken_by
    FROM (${actions})
),
counted AS (SELECT as_of AS slice, taken.* FROM taken JOIN runs ON taken_by <= run),
series AS (${series_of_counted}),
changes AS (
    SELECT slice, metric FROM series
    WINDOW earlier AS (PARTITION BY metric, bucket ORDER BY slice)
    QUALIFY lag(slice) OVER earlier IS NULL OR value IS DISTINCT FROM lag(value) OVER earlier
),
metrics(metric, source) AS (
    VALUES ('feed_users', 'feed'), ('views', 'feed'), ('likes', 'feed'), ('ctr', 'feed'),
           ('message_users', 'message'), ('messages', 'message')
),
reports AS (
    SELECT as_of, metric,
           (SELECT count(*) FROM taken WHERE taken_by = run AND taken.source = metrics.source) AS rows_taken,
           (SELECT count(*) FROM changes WHERE slice = as_of AND changes.metric = metrics.metric) AS buckets_changed
    FROM runs, metrics
)
SELECT * EXCLUDE (deviation_pct) FROM reports LEFT JOIN (${checks_of_series}) USING (as_of, metric)

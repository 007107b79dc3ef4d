WITH judged AS (
    SELECT *, bucket < [DATE '-infinity', DATE '2024-01-12', DATE '2024-01-19'][load] AS is_refused,
           bucket < DATE '2024-01-21' AS is_sealed
    FROM (${loaded_actions})
),
counted AS (SELECT 0 AS slice, * FROM judged WHERE NOT is_refused),
fates AS (
    SELECT source, bucket, is_sealed, count(*) FILTER (NOT is_refused AND NOT is_sealed) AS kept_rows,
           count(*) FILTER (NOT is_refused AND is_sealed) AS deleted_rows, count(*) FILTER (is_refused) AS refused_rows
    FROM judged
    GROUP BY ALL
)
SELECT metric, bucket, value, is_sealed, kept_rows, deleted_rows, refused_rows
FROM (SELECT metric, bucket, if(starts_with(metric, 'message'), 'message', 'feed') AS source FROM (${overall_series}))
JOIN fates USING (source, bucket)
LEFT JOIN (${series_of_counted}) USING (metric, bucket)

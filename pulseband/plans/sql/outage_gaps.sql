WITH occupied AS (
    SELECT source, country, bucket, count(*) AS total
    FROM (${labelled_actions})
    WHERE received_at <= time + INTERVAL 7 DAY
    GROUP BY ALL
),
gaps AS (
    SELECT source, country, bucket + INTERVAL 15 MINUTE AS gap_start,
           lead(bucket) OVER (PARTITION BY source, country ORDER BY bucket) AS gap_end
    FROM occupied
)
SELECT source, country, gap_start, gap_end, count(*) AS buckets, coalesce(sum(total), 0)::BIGINT AS rows_day_before
FROM (SELECT *, unnest(range(gap_start, gap_end, INTERVAL 15 MINUTE)) - INTERVAL 1 DAY AS bucket FROM gaps)
LEFT JOIN occupied USING (source, country, bucket)
GROUP BY ALL

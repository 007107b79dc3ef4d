WITH delivered AS (
    SELECT *, CASE received_at::DATE WHEN DATE '2024-01-10' THEN DATE '2024-01-11'
                                     WHEN DATE '2024-01-11' THEN DATE '2024-01-10'
                                     WHEN DATE '2024-01-22' THEN DATE '9999-12-31'
                                     ELSE received_at::DATE END AS turn,
           bucket + INTERVAL 22 MINUTE AS due
    FROM (${actions})
),
horizons AS (
    SELECT source, turn, max(max(received_at)) OVER earlier AS horizon
    FROM delivered
    GROUP BY source, turn
    WINDOW earlier AS (PARTITION BY source ORDER BY turn ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
judged AS (
    SELECT *, CASE WHEN received_at >= due THEN 'late'
                   WHEN horizon >= due + INTERVAL 36 HOUR THEN 'overtaken'
                   ELSE 'counted' END AS fate
    FROM delivered JOIN horizons USING (source, turn)
    WHERE bucket IS NOT NULL
)
SELECT source, bucket,
       count(*) FILTER (fate = 'counted') AS counted_rows,
       count(*) FILTER (fate = 'late') AS late_rows,
       count(*) FILTER (fate = 'overtaken') AS overtaken_rows,
       count(DISTINCT user_id) FILTER (fate = 'counted') AS users
FROM judged
GROUP BY ALL

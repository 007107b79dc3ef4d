WITH counted AS (
    SELECT *, time::DATE BETWEEN DATE '2024-01-21' AND DATE '2024-01-23' AS slice
    FROM (${actions})
    WHERE slice OR received_at < TIMESTAMP '2024-01-22 12:07'
)
SELECT metric, bucket, value, slice AS rebuilt FROM (${series_of_counted})

WITH counted AS (SELECT DISTINCT 0 AS slice, * EXCLUDE (received_at) FROM (${actions}))
SELECT metric, bucket, once.value, delivered.value AS raw_value
FROM (${series_of_counted}) AS once JOIN (${metric_series}) AS delivered USING (metric, bucket)

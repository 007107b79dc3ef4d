WITH anomalies AS (
    SELECT *,
           (lag(bucket) OVER (PARTITION BY metric ORDER BY bucket) = bucket - INTERVAL 15 MINUTE) IS NOT TRUE
               AS starts
    FROM (${seasonal_backtest})
    WHERE is_anomaly
)
SELECT metric, first_bucket, max(bucket) AS last_bucket, count(*) AS anomalies,
       max(deviation_pct) AS peak_deviation_pct,
       first(bucket ORDER BY deviation_pct DESC NULLS LAST, bucket) AS peak_bucket
FROM (SELECT *, max(bucket) FILTER (starts) OVER (PARTITION BY metric ORDER BY bucket) AS first_bucket FROM anomalies)
GROUP BY ALL

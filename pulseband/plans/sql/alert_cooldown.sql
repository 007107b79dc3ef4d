WITH RECURSIVE anomalies AS MATERIALIZED (FROM (${rolling_backtest}) WHERE is_anomaly),
sent(metric, bucket) AS (
    SELECT metric, min(bucket) FROM anomalies GROUP BY metric
    UNION ALL
    SELECT a.metric, min(a.bucket)
    FROM sent JOIN anomalies AS a ON a.metric = sent.metric AND a.bucket >= sent.bucket + INTERVAL 2 HOUR
    GROUP BY a.metric
)
SELECT metric, bucket, value, deviation_pct, (
    SELECT count(*) FROM anomalies AS held
    WHERE held.metric = sent.metric AND held.bucket > sent.bucket AND held.bucket < sent.bucket + INTERVAL 2 HOUR
) AS held_back
FROM sent JOIN anomalies USING (metric, bucket)

WITH series AS (${on_time_series}),
repeated AS (
    SELECT metric, bucket, value, is_anomaly
    FROM (${daily_seasonal_of_series})
    QUALIFY is_anomaly = lag(is_anomaly) OVER (PARTITION BY metric ORDER BY bucket)
)
SELECT metric, bucket, if(is_anomaly, 'firing', 'resolved') AS transition, value
FROM repeated
QUALIFY is_anomaly <> lag(is_anomaly, 1, false) OVER (PARTITION BY metric ORDER BY bucket)

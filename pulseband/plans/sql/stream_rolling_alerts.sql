WITH settings AS (FROM metric_catalog), series AS (${on_time_series})
SELECT metric, bucket, value, lower_bound, upper_bound, deviation_pct FROM (${rolling_of_series}) WHERE is_anomaly

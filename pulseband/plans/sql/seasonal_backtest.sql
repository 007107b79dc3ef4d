WITH series AS (${overall_series})
SELECT metric, bucket, value, lower_bound, upper_bound, is_anomaly, uplifted_anomaly, deviation_pct
FROM (${daily_seasonal_of_series})

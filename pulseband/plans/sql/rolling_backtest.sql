WITH settings AS (FROM metric_catalog), series AS (${overall_series})
SELECT metric, bucket, value, lower_bound, upper_bound, is_anomaly, deviation_pct FROM (${rolling_of_series})

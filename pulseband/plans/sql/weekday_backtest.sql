WITH settings AS (FROM metric_catalog), series AS (${overall_series}), lags(days) AS (VALUES (7), (14), (21), (28))
SELECT metric, bucket, value, lower_bound, upper_bound, is_anomaly, deviation_pct, readings::INT AS weeks
FROM (${seasonal_of_series})

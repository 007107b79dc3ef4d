SELECT s.metric,
       if(is_forecast, s.bucket + INTERVAL 1 DAY, s.bucket) AS bucket,
       if(is_forecast, NULL, s.value) AS value,
       lower_bound, upper_bound, is_forecast
FROM (SELECT *, bucket < TIMESTAMP '2024-01-29 06:00' AS is_forecast FROM (${metric_series})) AS s
JOIN (${seasonal_baseline}) AS b ON b.metric = s.metric AND b.slot = hour(s.bucket) * 4 + minute(s.bucket) // 15
WHERE s.bucket >= TIMESTAMP '2024-01-28 18:00' AND s.bucket < TIMESTAMP '2024-01-29 18:00'

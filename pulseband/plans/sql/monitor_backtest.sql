WITH settings AS (
    SELECT monitor_id AS slice, metric, k AS seasonal_k, smooth_slots, uplift
    FROM monitors JOIN metric_catalog USING (metric)
),
counted AS (
    SELECT m.monitor_id AS slice, a.*
    FROM (${actions}) AS a
    JOIN monitors AS m
        ON (m.os IS NULL OR m.os = a.os)
        AND (m.country IS NULL OR m.country = a.country)
        AND (m.city IS NULL OR m.city = a.city)
),
series AS (FROM (${series_of_counted}) SEMI JOIN settings USING (slice, metric)),
lags(days) AS (FROM range(1, 10))
SELECT monitor_id, count(bucket) AS judged, count(*) FILTER (is_anomaly) AS anomalies,
       max(bucket) FILTER (is_anomaly) AS last_anomaly
FROM monitors LEFT JOIN (${seasonal_of_series}) ON slice = monitor_id
GROUP BY ALL

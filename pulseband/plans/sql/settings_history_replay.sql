WITH edits(metric, start, setting, level) AS (
    VALUES ('views', TIMESTAMP '2024-01-15', 'seasonal_k', 1.5), ('views', TIMESTAMP '2024-01-15', 'uplift', 0),
           ('ctr', TIMESTAMP '2024-01-20 12:07', 'smooth_slots', 3),
           ('ctr', TIMESTAMP '2024-01-20 12:07', 'rolling_n', 8),
           ('views', TIMESTAMP '2024-01-24 09:30', 'seasonal_k', 2),
           ('views', TIMESTAMP '2024-01-18 06:00', 'seasonal_k', 1),
           ('views', TIMESTAMP '2024-01-18 06:00', 'rolling_k', 3)
),
starts AS (SELECT metric, start AS settings_from FROM edits UNION SELECT metric, NULL FROM metric_catalog),
-- Each version of a metric's settings is judged over all of history, as if it were a metric of its own.
settings AS (
    SELECT starts.metric AS name, settings_from, concat(starts.metric, settings_from) AS metric,
           ifnull(arg_max(level, start) FILTER (setting = 'rolling_n'), min(rolling_n))::INT AS rolling_n,
           ifnull(arg_max(level, start) FILTER (setting = 'rolling_k'), min(rolling_k)) AS rolling_k,
           ifnull(arg_max(level, start) FILTER (setting = 'seasonal_k'), min(seasonal_k)) AS seasonal_k,
           ifnull(arg_max(level, start) FILTER (setting = 'smooth_slots'), min(smooth_slots))::INT AS smooth_slots,
           ifnull(arg_max(level, start) FILTER (setting = 'uplift'), min(uplift))::INT AS uplift
    FROM starts
    JOIN metric_catalog USING (metric)
    LEFT JOIN edits ON edits.metric = starts.metric AND start <= settings_from
    GROUP BY starts.metric, settings_from
),
series AS (
    SELECT readings.* REPLACE (settings.metric AS metric)
    FROM (${overall_series}) AS readings JOIN settings ON name = readings.metric
),
verdicts AS (
    (
        WITH lags(days) AS (FROM range(1, 10))
        SELECT 'seasonal' AS detector, metric, bucket, value, (low + 100 * uplift) / 100 AS lower_bound,
               (high + 100 * uplift) / 100 AS upper_bound, uplifted_anomaly AS is_anomaly
        FROM (${seasonal_of_series})
    )
    UNION ALL SELECT 'rolling', metric, bucket, value, lower_bound, upper_bound, is_anomaly FROM (${rolling_of_series})
)
SELECT detector, name AS metric, bucket, settings_from, value, lower_bound, upper_bound, is_anomaly
FROM verdicts JOIN settings USING (metric)
WHERE settings_from IS NOT DISTINCT FROM (
    SELECT max(start) FROM edits WHERE edits.metric = name AND start <= bucket + INTERVAL 22 MINUTE
)

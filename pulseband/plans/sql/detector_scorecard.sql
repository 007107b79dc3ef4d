WITH verdicts AS (${all_verdicts})
SELECT detector, metric,
       count(*) FILTER (is_anomaly AND ticketed) AS hits,
       count(*) FILTER (is_anomaly AND NOT ticketed) AS false_alarms,
       count(*) FILTER (NOT is_anomaly AND ticketed) AS misses,
       count(*) FILTER (NOT is_anomaly AND NOT ticketed) AS quiet,
       hits / nullif(hits + false_alarms, 0) AS alarm_precision,
       hits / nullif(hits + misses, 0) AS alarm_recall
FROM (${ticketed_verdicts})
GROUP BY detector, metric

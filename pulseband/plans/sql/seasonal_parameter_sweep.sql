WITH settings AS (
    SELECT metric, uplift, k::DOUBLE AS seasonal_k, width AS smooth_slots
    FROM metric_catalog, unnest([0.5, 0.7, 1.5, 3.5, 5]) AS factors(k), unnest([2, 3, 4, 7]) AS widths(width)
),
series AS (${overall_series}),
lags(days) AS (FROM range(1, 10)),
verdicts AS (${seasonal_of_series})
SELECT metric, seasonal_k, smooth_slots, count(*) AS judged,
       count(*) FILTER (is_anomaly AND ticketed) AS hits,
       count(*) FILTER (is_anomaly AND NOT ticketed) AS false_alarms,
       count(*) FILTER (NOT is_anomaly AND ticketed) AS misses
FROM (${ticketed_verdicts})
GROUP BY ALL

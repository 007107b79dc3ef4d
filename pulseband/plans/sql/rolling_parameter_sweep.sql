WITH settings AS (
    SELECT metric, n AS rolling_n, k::DOUBLE AS rolling_k
    FROM metric_catalog, unnest([8, 10, 16, 24]) AS lengths(n), unnest([1, 1.5, 2, 3]) AS factors(k)
),
series AS (${overall_series}),
verdicts AS (${rolling_of_series})
SELECT metric, rolling_n, rolling_k, count(*) AS judged,
       count(*) FILTER (is_anomaly AND ticketed) AS hits,
       count(*) FILTER (is_anomaly AND NOT ticketed) AS false_alarms,
       count(*) FILTER (NOT is_anomaly AND ticketed) AS misses
FROM (${ticketed_verdicts})
GROUP BY ALL

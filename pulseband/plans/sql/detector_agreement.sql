WITH said AS (
    SELECT detector, metric, bucket, if(is_anomaly, 'anomaly', 'normal') AS verdict
    FROM (${all_verdicts})
    WHERE is_anomaly IS NOT NULL
),
combined AS (
    SELECT metric,
           coalesce(max(verdict) FILTER (detector = 'rolling'), 'none') AS rolling,
           coalesce(max(verdict) FILTER (detector = 'sigma'), 'none') AS sigma,
           coalesce(max(verdict) FILTER (detector = 'seasonal'), 'none') AS seasonal
    FROM (${metric_series}) LEFT JOIN said USING (metric, bucket)
    GROUP BY metric, bucket
)
SELECT *, buckets / sum(buckets) OVER (PARTITION BY metric) AS share
FROM (SELECT *, count(*) AS buckets FROM combined GROUP BY ALL)

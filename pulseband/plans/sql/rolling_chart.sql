WITH shown AS (
    SELECT *, list(round(value * 100)) OVER (PARTITION BY metric ORDER BY bucket) AS so_far
    FROM (${day_over_day}) JOIN metric_catalog USING (metric)
    WHERE bucket >= TIMESTAMP '2024-01-29 18:07' - INTERVAL 85000 SECOND AND bucket < TIMESTAMP '2024-01-29 18:00'
),
quartiles AS (
    SELECT metric, bucket, value, value_yesterday, rolling_k::DECIMAL(19, 6) AS k,
           quantile_cont(cents, 0.25)::DECIMAL(18, 2) AS q1, quantile_cont(cents, 0.75)::DECIMAL(18, 2) AS q3
    FROM (SELECT *, unnest(list_reverse(so_far)[1:rolling_n]) AS cents FROM shown)
    GROUP BY ALL
)
SELECT metric, bucket, value, value_yesterday,
       round_even((q1 - k * (q3 - q1))::DOUBLE, 0) / 100 AS lower_bound,
       round_even((q3 + k * (q3 - q1))::DOUBLE, 0) / 100 AS upper_bound
FROM quartiles

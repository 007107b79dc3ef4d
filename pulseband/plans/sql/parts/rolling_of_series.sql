-- Rolling verdicts for the tables `series` and `settings`.
WITH twinned AS (
    SELECT today.*, yesterday.value AS value_yesterday,
           row_number() OVER (PARTITION BY slice, metric ORDER BY today.bucket) AS place
    FROM series AS today
    JOIN (SELECT * REPLACE (bucket + INTERVAL 1 DAY AS bucket) FROM series) AS yesterday USING (slice, metric, bucket)
),
wanted AS (
    SELECT *, place - unnest(range(1, rolling_n + 1)) AS earlier_place
    FROM twinned JOIN settings USING (metric)
),
histories AS (
    SELECT w.slice, w.metric, w.bucket, w.value, w.cents, w.rolling_n, w.rolling_k,
           quantile_cont(h.cents, 0.25)::DECIMAL(18, 2) AS q1,
           quantile_cont(h.cents, 0.75)::DECIMAL(18, 2) AS q3,
           count(h.cents) AS n,
           sum(h.cents::HUGEINT) AS total,
           sum(h.cents::HUGEINT * h.cents::HUGEINT) AS squares
    FROM wanted AS w
    LEFT JOIN twinned AS h
        ON h.slice = w.slice AND h.metric = w.metric AND h.place = w.earlier_place
        AND h.bucket >= w.bucket - INTERVAL '23 hours 15 minutes'
    GROUP BY ALL
)
SELECT *,
       round_even((q1 - rolling_k::DECIMAL(19, 6) * (q3 - q1))::DOUBLE, 0) / 100 AS lower_bound,
       round_even((q3 + rolling_k::DECIMAL(19, 6) * (q3 - q1))::DOUBLE, 0) / 100 AS upper_bound,
       NOT (lower_bound < value AND value < upper_bound) AS is_anomaly,
       round_even(total / n, 0) AS mean,
       round_even(100 * abs(cents - mean) / nullif(mean, 0), 0)::BIGINT AS deviation_pct
FROM histories

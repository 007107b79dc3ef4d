WITH counts AS (FROM (${country_series}) WHERE metric IN ('views', 'likes', 'messages')),
spans AS (
    SELECT metric, time_bucket(INTERVAL 15 MINUTE, started_at) AS low,
           time_bucket(INTERVAL 15 MINUTE, ended_at - INTERVAL 1 MICROSECOND) AS high
    FROM incident_tickets
    WHERE ended_at > started_at
),
starts AS (
    SELECT DISTINCT metric, low AS first_bucket
    FROM spans AS own
    WHERE NOT EXISTS (FROM spans WHERE metric = own.metric AND own.low - INTERVAL 15 MINUTE BETWEEN low AND high)
),
ends AS (
    SELECT DISTINCT metric, high
    FROM spans AS own
    WHERE NOT EXISTS (FROM spans WHERE metric = own.metric AND own.high + INTERVAL 15 MINUTE BETWEEN low AND high)
),
incidents AS (
    SELECT metric, first_bucket, min(high) AS last_bucket
    FROM starts JOIN ends USING (metric)
    WHERE high >= first_bucket
    GROUP BY ALL
),
histories AS (
    SELECT DISTINCT metric, bucket + to_days(back::INT) AS covered, bucket
    FROM counts AS own, range(1, 10) AS days(back)
    WHERE NOT EXISTS (FROM spans WHERE metric = own.metric AND own.bucket BETWEEN low AND high)
),
usual AS (
    SELECT metric, first_bucket, last_bucket, country, covered AS bucket, median(coalesce(value, 0)) AS usual
    FROM incidents
    JOIN histories USING (metric)
    JOIN (SELECT DISTINCT metric, country FROM counts) USING (metric)
    LEFT JOIN counts USING (metric, bucket, country)
    WHERE covered BETWEEN first_bucket AND last_bucket
    GROUP BY 1, 2, 3, 4, 5
)
SELECT metric, first_bucket, last_bucket, country, sum(coalesce(value, 0))::BIGINT AS actual, sum(usual) AS expected,
       actual - expected AS impact
FROM usual LEFT JOIN counts USING (metric, bucket, country)
GROUP BY 1, 2, 3, 4
HAVING actual > 0 OR expected > 0

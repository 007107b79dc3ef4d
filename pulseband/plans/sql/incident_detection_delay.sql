WITH asked AS (SELECT *, unnest(['rolling', 'seasonal']) AS detector FROM incident_tickets WHERE ended_at > started_at)
SELECT ticket_id, t.detector, count(bucket) AS anomalies, min(bucket) + INTERVAL 15 MINUTE AS detected_at,
       date_sub('second', started_at, detected_at) AS delay_seconds
FROM asked AS t
LEFT JOIN (FROM (${all_verdicts}) WHERE is_anomaly) AS v
    ON v.detector = t.detector AND v.metric = t.metric
    AND bucket + INTERVAL 15 MINUTE > started_at AND bucket < ended_at
GROUP BY ticket_id, t.detector, started_at

-- The judged rows of the table `verdicts`, with `ticketed`.
SELECT *, EXISTS (
    FROM incident_tickets AS t
    WHERE t.metric = v.metric AND t.ended_at > t.started_at
      AND t.started_at < v.bucket + INTERVAL 15 MINUTE AND t.ended_at > v.bucket
) AS ticketed
FROM verdicts AS v
WHERE is_anomaly IS NOT NULL

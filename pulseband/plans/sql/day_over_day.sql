WITH series AS (${metric_series})
SELECT today.*, yesterday.value AS value_yesterday,
       100 * (today.value - yesterday.value) / nullif(yesterday.value, 0) AS change_pct
FROM series AS today
JOIN series AS yesterday ON yesterday.metric = today.metric AND yesterday.bucket = today.bucket - INTERVAL 1 DAY

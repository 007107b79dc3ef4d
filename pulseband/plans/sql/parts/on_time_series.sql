WITH counted AS (SELECT 0 AS slice, * FROM (${actions}) WHERE received_at < bucket + INTERVAL 22 MINUTE)
FROM (${series_of_counted})

WITH series AS (SELECT * REPLACE (TIMESTAMP '2024-01-29 18:07' AS slice) FROM (${overall_series}))
SELECT * EXCLUDE (as_of) FROM (${checks_of_series})

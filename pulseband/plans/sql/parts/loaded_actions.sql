-- The actions with the number of the load that brings them.
SELECT *, CASE WHEN received_at < TIMESTAMP '2024-01-22 12:07' THEN 1
               WHEN received_at < TIMESTAMP '2024-01-29 18:07' THEN 2
               ELSE 3 END AS load
FROM (${actions})

WITH counted AS (SELECT 0 AS slice, * FROM (${actions}))
FROM (${series_of_counted})

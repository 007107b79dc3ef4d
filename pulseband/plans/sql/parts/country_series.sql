WITH counted AS (SELECT country AS slice, * FROM (${labelled_actions}))
SELECT slice AS country, * FROM (${series_of_counted})

WITH counted AS (
    SELECT *, unnest([
        ['all', '*', '*'], ['os', os, '*'], ['country', '*', country], ['os_country', os, country]
    ]) AS slice
    FROM (${labelled_actions})
)
SELECT slice[1] AS slice_level, slice[2] AS os, slice[3] AS country, metric, bucket, value
FROM (${series_of_counted})

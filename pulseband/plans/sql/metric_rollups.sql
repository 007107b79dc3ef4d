WITH counted AS (
    SELECT * REPLACE (date_trunc(slice, time)::TIMESTAMP AS bucket)
    FROM (SELECT *, unnest(['hour', 'day', 'week']) AS slice FROM (${actions}))
)
SELECT slice AS grain, metric, bucket AS period_start, value FROM (${series_of_counted})

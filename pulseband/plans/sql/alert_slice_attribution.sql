WITH series AS (${overall_series}),
alerts AS (FROM (${daily_seasonal_of_series}) WHERE is_anomaly AND metric IN ('views', 'likes', 'messages')),
slices AS (
    WITH counted AS (SELECT *, [os, country] AS slice FROM (${labelled_actions}))
    SELECT *, bucket + to_days(days::INT) AS alert_bucket FROM (${series_of_counted}), range(10) AS lags(days)
),
compared AS (
    SELECT a.metric, a.bucket, a.readings, s.slice[1] AS os, s.slice[2] AS country,
           sum(if(days = 0, s.value, 0))::BIGINT AS value, sum(if(days > 0, s.value, 0))::BIGINT AS earlier
    FROM alerts AS a JOIN slices AS s ON s.metric = a.metric AND s.alert_bucket = a.bucket
    GROUP BY ALL
)
SELECT metric, bucket,
       row_number() OVER (PARTITION BY metric, bucket ORDER BY abs(value * readings - earlier) DESC, os, country)::INT
           AS position,
       os, country, value, earlier / readings AS expected, value - expected AS excess
FROM compared
WHERE value * readings <> earlier
QUALIFY position <= 3

WITH counted AS (SELECT *, {country: country, city: city} AS slice FROM (${labelled_actions})),
series AS (${series_of_counted})
SELECT slice.country AS country, slice.city AS city, metric, bucket, value, lower_bound, upper_bound, deviation_pct
FROM (${daily_seasonal_of_series})
WHERE is_anomaly AND readings >= 3

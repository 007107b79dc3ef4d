SELECT country, metric, bucket, value FROM (${country_series})

SELECT metric, bucket, value FROM (${on_time_series})

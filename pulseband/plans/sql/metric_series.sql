SELECT metric, bucket, value FROM (${overall_series})

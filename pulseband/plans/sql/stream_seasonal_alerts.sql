SELECT s.metric, bucket, value, lower_bound, upper_bound,
       round_even(100 * abs(2 * cents - twice_centre) / nullif(twice_centre, 0), 0)::BIGINT AS deviation_pct
FROM (${on_time_series}) AS s
JOIN (SELECT *, round(100 * (lower_bound + upper_bound)) AS twice_centre FROM (${seasonal_baseline})) AS b
    ON b.metric = s.metric AND b.slot = hour(bucket) * 4 + minute(bucket) // 15
WHERE NOT (lower_bound < value AND value < upper_bound)

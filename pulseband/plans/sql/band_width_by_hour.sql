SELECT metric, hour(bucket)::INT AS hour_of_day, count(*) AS judged,
       count(*) FILTER (value <= lower_bound) AS too_low,
       count(*) FILTER (is_anomaly) - too_low AS too_high,
       avg(upper_bound - lower_bound) AS mean_width,
       avg(100 * (upper_bound - lower_bound) / nullif(upper_bound + lower_bound, 0)) AS mean_spread_pct
FROM (${seasonal_backtest})
GROUP BY metric, hour_of_day

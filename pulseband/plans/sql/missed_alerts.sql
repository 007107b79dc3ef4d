SELECT metric, bucket, value, deviation_pct,
       (SELECT max(started_at) FROM check_runs WHERE started_at < ends) AS previous_run_at,
       (SELECT min(started_at) FROM check_runs WHERE started_at > ends) AS next_run_at
FROM (SELECT *, bucket + INTERVAL 15 MINUTE AS ends FROM (${seasonal_backtest}) WHERE is_anomaly)
WHERE NOT EXISTS (FROM check_runs WHERE started_at >= ends AND started_at < ends + INTERVAL 15 MINUTE)

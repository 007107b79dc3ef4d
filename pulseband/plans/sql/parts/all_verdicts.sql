SELECT 'rolling' AS detector, * FROM (${rolling_backtest})
UNION ALL BY NAME SELECT 'sigma' AS detector, * FROM (${sigma_backtest})
UNION ALL BY NAME SELECT 'seasonal' AS detector, * FROM (${seasonal_backtest})

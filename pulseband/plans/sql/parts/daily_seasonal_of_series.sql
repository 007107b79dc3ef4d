-- Seasonal verdicts for the table `series`, with the catalog's settings and nine days of history.
WITH settings AS (FROM metric_catalog), lags(days) AS (FROM range(1, 10))
FROM (${seasonal_of_series})

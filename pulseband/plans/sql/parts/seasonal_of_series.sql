-- Seasonal verdicts for the tables `series` and `settings`; `lags` lists how many days back history lies.
WITH slotted AS (SELECT *, hour(bucket) * 4 + minute(bucket) // 15 AS slot FROM series WHERE value IS NOT NULL),
histories AS (SELECT *, bucket::DATE + days::INT AS band_of FROM slotted, lags)
SELECT *,
       low / 100 AS lower_bound,
       high / 100 AS upper_bound,
       NOT (low < cents AND cents < high) AS is_anomaly,
       NOT (low + 100 * uplift < cents AND cents < high + 100 * uplift) AS uplifted_anomaly,
       round_even(100 * abs(2 * cents - low - high) / nullif(low + high, 0), 0)::BIGINT AS deviation_pct
FROM (SELECT *, bucket::DATE AS band_of FROM slotted)
JOIN (${bands_of_histories}) USING (slice, metric, band_of, slot)

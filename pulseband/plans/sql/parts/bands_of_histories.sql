-- Smoothed bands, in hundredths, for the tables `histories` (slice, metric, band_of, slot, cents) and `settings`.
WITH quartiles AS (
    SELECT slice, metric, band_of, slot, count(*) AS readings,
           quantile_cont(cents, 0.25)::DECIMAL(18, 2) AS q1,
           quantile_cont(cents, 0.5)::DECIMAL(18, 2) AS q2,
           quantile_cont(cents, 0.75)::DECIMAL(18, 2) AS q3
    FROM histories
    WHERE cents IS NOT NULL
    GROUP BY ALL
),
fenced AS (
    SELECT quartiles.*, seasonal_k, smooth_slots, uplift,
           round_even((q1 - seasonal_k::DECIMAL(19, 6) * (q3 - q1))::DOUBLE, 0) AS low_fence,
           round_even((q3 + seasonal_k::DECIMAL(19, 6) * (q3 - q1))::DOUBLE, 0) AS high_fence,
           dense_rank() OVER (PARTITION BY slice, metric, band_of ORDER BY slot) AS place
    FROM quartiles NATURAL JOIN settings
),
smoothed AS (
    SELECT slice, metric, band_of, seasonal_k, smooth_slots, place,
           round_even(sum(low_fence) / count(*), 0) AS low,
           round_even(sum(high_fence) / count(*), 0) AS high
    FROM (SELECT * EXCLUDE (place), place + unnest(range(smooth_slots)) AS place FROM fenced)
    GROUP BY ALL
)
FROM fenced NATURAL JOIN smoothed

WITH RECURSIVE polish(metric, bucket, value, slot_effect, day_effect, residual, sweeps) AS (
    SELECT metric, bucket, value, 0::DOUBLE, 0::DOUBLE, value, 0 FROM (${metric_series}) WHERE value IS NOT NULL
    UNION ALL
    SELECT metric, bucket, value, slot_effect + of_slot, day_effect + of_day, residual - of_slot - of_day, sweeps + 1
    FROM (
        SELECT *, median(residual - of_slot) OVER (PARTITION BY metric, bucket::DATE) AS of_day
        FROM (SELECT *, median(residual) OVER (PARTITION BY metric, bucket::TIME) AS of_slot FROM polish)
    )
    WHERE sweeps < 5
)
SELECT * EXCLUDE (sweeps) FROM polish WHERE sweeps = 5

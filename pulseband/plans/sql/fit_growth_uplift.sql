WITH centred AS (
    SELECT country, metric, value - avg(value) OVER of_slot AS y, day - avg(day) OVER of_slot AS x
    FROM (SELECT *, bucket::DATE - DATE '2024-01-19' AS day FROM (${country_series}))
    WHERE value IS NOT NULL AND bucket >= TIMESTAMP '2024-01-19 18:00' AND bucket < TIMESTAMP '2024-01-28 18:00'
    WINDOW of_slot AS (PARTITION BY country, metric, bucket::TIME)
)
SELECT country, metric, readings, if(abs(slope) < 1e-9, 0, slope) AS daily_growth, 5 * daily_growth AS uplift
FROM (
    SELECT country, metric, count(*) AS readings, sum(x * y) / nullif(sum(x * x), 0) AS slope
    FROM centred
    GROUP BY ALL
)

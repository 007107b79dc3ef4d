SELECT * REPLACE (
    coalesce(os, 'unknown') AS os, coalesce(country, 'unknown') AS country, coalesce(city, 'unknown') AS city
)
FROM (${actions})

WITH heard AS (
    SELECT DISTINCT source, os, country, time AS silent_from
    FROM (${labelled_actions})
    WHERE received_at BETWEEN time AND time + INTERVAL 5 MINUTE
)
SELECT *, lead(silent_from) OVER (PARTITION BY source, os, country ORDER BY silent_from) AS resumed_at
FROM heard
QUALIFY coalesce(resumed_at, max(silent_from) OVER ()) >= silent_from + INTERVAL 30 MINUTE

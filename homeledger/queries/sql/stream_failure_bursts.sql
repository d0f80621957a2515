WITH troubled AS (
    SELECT *, {{host}} AS host,
           fetched_at - lag(fetched_at) OVER (PARTITION BY host ORDER BY fetched_at) AS pause
    FROM (SELECT DISTINCT * FROM captures WHERE html IS NULL OR attempt > 0)
),
numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 60 SECONDS)
                  OVER (PARTITION BY host ORDER BY fetched_at) AS burst
    FROM troubled
)
SELECT host, min(fetched_at) AS started_at, max(fetched_at) AS ended_at, count(*) AS n_captures,
       count(*) - count(html) AS n_failed, max(attempt) AS max_attempt
FROM numbered
GROUP BY host, burst
HAVING count(*) >= 5

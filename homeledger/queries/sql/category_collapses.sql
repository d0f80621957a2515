WITH {{runs_and_sightings}},
sizes AS (
    SELECT run_id, start_ord, count(code) AS n_records
    FROM (FROM runs, (SELECT DISTINCT start_ord FROM listings))
    LEFT JOIN (SELECT DISTINCT * FROM listings) USING (run_id, start_ord)
    GROUP BY ALL
)
SELECT run_id, start_ord, lag(run_id) OVER by_start_url AS previous_run_id,
       lag(n_records) OVER by_start_url AS previous_records, n_records
FROM sizes
WINDOW by_start_url AS (PARTITION BY start_ord ORDER BY run_id)
QUALIFY n_records < previous_records / 2

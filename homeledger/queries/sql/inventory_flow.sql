WITH {{runs_and_sightings}},
live AS (
    SELECT run_no, code, location, property_type, true AS here
    FROM sightings WHERE listed = 'Listed'
)
SELECT run_id, location, property_type, count(live.here) AS n_live,
       count(*) FILTER (was.here IS NULL) AS n_entered,
       count(*) FILTER (live.here IS NULL) AS n_left
FROM live
FULL JOIN (SELECT * REPLACE (run_no + 1 AS run_no) FROM live) AS was
    USING (run_no, code, location, property_type)
JOIN runs USING (run_no)
GROUP BY ALL

WITH RECURSIVE {{runs_and_sightings}},
collapses AS ({{category_collapses}}),
unguarded AS ({{backfill_master}}),
states (run_no, code, listed, start_ord, n_spared, delisted_run_id) AS (
    SELECT 0::BIGINT, code, listing_master.listed, NULL::BIGINT, 0, NULL::BIGINT
    FROM unguarded LEFT JOIN listing_master USING (code)
    UNION ALL
    SELECT run_no, code,
           CASE WHEN seen THEN shown WHEN at_risk AND collapsed THEN 'Listed' ELSE 'Unlisted' END,
           start_ord, n_spared + (at_risk AND collapsed)::INT,
           if(at_risk AND NOT collapsed, run_id, delisted_run_id)
    FROM (
        SELECT runs.run_no, runs.run_id, states.code, n_spared, delisted_run_id, s.listed AS shown,
               s.code IS NOT NULL AS seen, coalesce(s.start_ord, states.start_ord) AS start_ord,
               s.code IS NULL AND states.listed IS NOT DISTINCT FROM 'Listed' AS at_risk,
               c.run_id IS NOT NULL AS collapsed
        FROM states
        JOIN runs ON runs.run_no = states.run_no + 1
        LEFT JOIN sightings AS s ON s.run_id = runs.run_id AND s.code = states.code
        LEFT JOIN collapses AS c ON c.run_id = runs.run_id AND c.start_ord = states.start_ord
    )
)
SELECT unguarded.* REPLACE (states.listed AS listed), n_spared, delisted_run_id
FROM unguarded JOIN states USING (code)
WHERE run_no = (SELECT count(*) FROM runs)

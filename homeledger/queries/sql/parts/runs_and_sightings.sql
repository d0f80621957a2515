runs AS (
    SELECT run_id, run_ts, row_number() OVER (ORDER BY run_id) AS run_no
    FROM (SELECT DISTINCT run_id, run_ts FROM crawl_runs)
    WHERE run_id IN (SELECT run_id FROM listings)
),
sightings AS (
    SELECT * FROM listings JOIN runs USING (run_id)
    QUALIFY row_number() OVER (PARTITION BY run_id, code ORDER BY start_ord, page_no, link_pos) = 1
)

WITH {{runs_and_sightings}}
SELECT 1 + row_number() OVER (ORDER BY start_ord, page_no, link_pos) AS row_no, {{master_columns}}
FROM (
    SELECT DISTINCT *, run_ts AS first_scrape_date, run_ts AS last_scrape_date,
           last_price_usd AS original_price_usd, last_price_idr AS original_price_idr
    FROM listings JOIN runs USING (run_id)
    WHERE run_no = 1
)

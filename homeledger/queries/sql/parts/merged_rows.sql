-- Needs "batch", some sightings, and "previous", a master.
merged AS (
    SELECT latest.*, latest.run_ts AS last_scrape_date,
           coalesce(previous.first_scrape_date, earliest.run_ts) AS first_scrape_date,
           coalesce(previous.original_price_usd, earliest.last_price_usd) AS original_price_usd,
           coalesce(previous.original_price_idr, earliest.last_price_idr) AS original_price_idr
    FROM (FROM batch QUALIFY run_id = max(run_id) OVER (PARTITION BY code)) AS latest
    JOIN (FROM batch QUALIFY run_id = min(run_id) OVER (PARTITION BY code)) AS earliest
        ON earliest.code = latest.code
    LEFT JOIN previous ON previous.code = latest.code
)

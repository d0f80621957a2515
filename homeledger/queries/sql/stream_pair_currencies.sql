WITH halves AS (
    FROM captures
    WHERE attempt BETWEEN 0 AND 20 AND html IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_id, url, attempt, currency ORDER BY capture_id) = 1
)
SELECT run_id, url, attempt,
       CASE WHEN usd.capture_id IS NULL THEN 'idr_only'
            WHEN idr.capture_id IS NULL THEN 'usd_only' ELSE 'paired' END AS status,
       usd.capture_id AS usd_capture_id, idr.capture_id AS idr_capture_id,
       CASE WHEN idr.final_url = url THEN 'Listed'
            WHEN idr.capture_id IS NOT NULL THEN 'Unlisted' END AS listed,
       epoch_us(idr.fetched_at) - epoch_us(usd.fetched_at) AS gap_micros
FROM (FROM halves WHERE currency = 'USD') AS usd
FULL JOIN (FROM halves WHERE currency = 'IDR') AS idr USING (run_id, url, attempt)

SELECT run_id, url, final_url, if(final_url = url, 'Listed', 'Unlisted') AS listed
FROM captures
WHERE currency = 'IDR' AND final_url IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY run_id, url ORDER BY attempt, capture_id) = 1

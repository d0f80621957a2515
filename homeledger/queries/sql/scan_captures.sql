SELECT run_id, url, currency, capture_id, attempt, final_url, strlen(html)::INT AS html_bytes
FROM captures
WHERE html IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY run_id, url, currency ORDER BY attempt, capture_id) = 1

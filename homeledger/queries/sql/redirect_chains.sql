WITH RECURSIVE steps AS (
    SELECT url, final_url AS next_url
    FROM captures
    WHERE currency = 'IDR' AND final_url IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, capture_id DESC) = 1
        AND final_url <> url
),
ending (url, end_url, hops) AS (
    SELECT url, next_url, 1 FROM steps WHERE next_url NOT IN (SELECT url FROM steps)
    UNION ALL
    SELECT steps.url, end_url, hops + 1 FROM steps JOIN ending ON ending.url = steps.next_url
)
SELECT url, next_url, end_url, hops, end_url IS NULL AS in_loop
FROM steps LEFT JOIN ending USING (url)

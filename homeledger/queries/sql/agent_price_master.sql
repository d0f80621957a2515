WITH texts AS (FROM price_texts),
amounts AS (
    SELECT url, currency, run_id, fragment_id, coalesce(written, 0) AS price
    FROM texts LEFT JOIN (
        {{written_amounts}}
    ) USING (fragment_id)
)
SELECT url,
       first(price ORDER BY run_id, fragment_id) FILTER (currency = 'USD') AS original_price_usd,
       first(price ORDER BY run_id DESC, fragment_id) FILTER (currency = 'USD') AS last_price_usd,
       first(price ORDER BY run_id, fragment_id) FILTER (currency = 'IDR') AS original_price_idr,
       first(price ORDER BY run_id DESC, fragment_id) FILTER (currency = 'IDR') AS last_price_idr
FROM amounts GROUP BY url

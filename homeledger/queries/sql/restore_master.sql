SELECT {{master_columns}}, copied_at AS restored_from
FROM (
    SELECT * REPLACE (
        first_value(first_scrape_date IGNORE NULLS) OVER so_far AS first_scrape_date,
        first_value(original_price_usd IGNORE NULLS) OVER so_far AS original_price_usd,
        first_value(original_price_idr IGNORE NULLS) OVER so_far AS original_price_idr)
    FROM master_backups
    WHERE copied_at <= TIMESTAMP '2024-05-15'
    WINDOW so_far AS (PARTITION BY code ORDER BY copied_at)
    QUALIFY copied_at = max(copied_at) OVER (PARTITION BY code)
)

SELECT code, listed,
       CASE WHEN least(last_price_usd, original_price_usd) > 0
            THEN (last_price_usd - original_price_usd) / original_price_usd END AS change_usd,
       CASE WHEN least(last_price_idr, original_price_idr) > 0
            THEN (last_price_idr - original_price_idr) / original_price_idr END AS change_idr,
       CASE WHEN change_usd + change_idr IS NULL THEN 'unknown'
            WHEN sign(change_usd) <> sign(change_idr) THEN 'exchange_rate'
            ELSE ['cut', 'none', 'raise'][sign(change_usd) + 2]
       END AS move,
       date_diff('day', first_scrape_date::DATE, last_scrape_date::DATE)::INT AS days_seen
FROM listing_master

SELECT run_id, code, url, last_price_usd AS price_usd, payment_period_usd AS period_usd,
       count(*) OVER (PARTITION BY run_id, code, url) AS n_cards,
       first_value(url) OVER by_code AS kept_url,
       first_value(last_price_usd) OVER by_code AS kept_price_usd,
       first_value(payment_period_usd) OVER by_code AS kept_period_usd
FROM (SELECT DISTINCT * FROM listings)
WINDOW by_code AS (PARTITION BY run_id, code ORDER BY start_ord, page_no, link_pos),
       by_url AS (PARTITION BY run_id, code, url ORDER BY start_ord, page_no, link_pos)
QUALIFY url <> kept_url AND row_number() OVER by_url = 1

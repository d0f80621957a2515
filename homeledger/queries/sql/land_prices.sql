SELECT fragment_id, currency, if(price_text IS NULL, NULL, price) AS price,
       if(price_text IS NULL, NULL, payment_period) AS payment_period
FROM (
    {{page_prices}}
) WHERE category = 'land' AND fetched_as = 'land'

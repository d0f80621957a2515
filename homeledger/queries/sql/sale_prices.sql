SELECT fragment_id, currency, price, payment_period
FROM (
    {{page_prices}}
) WHERE category = 'sale' AND fetched_as = 'sale'

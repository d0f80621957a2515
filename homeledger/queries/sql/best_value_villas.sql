SELECT location, type_of_sale,
       (row_number() OVER (PARTITION BY location, type_of_sale ORDER BY usd_per_sqm, code))::INT
           AS value_rank,
       code, title, last_price_usd, usd_per_sqm
FROM ({{villas_on_sale}})
WHERE type_of_sale IN ('leasehold', 'freehold') AND location <> 'Unknown'
QUALIFY value_rank <= 10

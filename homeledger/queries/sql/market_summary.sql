SELECT grouping(location, type_of_sale, bedrooms)::INT AS rolled_up, location, type_of_sale,
       bedrooms, count(*) AS n_listings, median(last_price_usd::DOUBLE) AS median_price_usd,
       median(usd_per_sqm) AS median_usd_per_sqm,
       count(*) FILTER (pool = 'yes') / count(*) AS pool_share
FROM ({{villas_on_sale}})
GROUP BY CUBE (location, type_of_sale, bedrooms)
HAVING count(*) > 0

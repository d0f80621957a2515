SELECT location, bedrooms, count(price) AS n_sale, count(rent) AS n_rent,
       median(price) AS median_price_usd, median(rent) AS median_yearly_rent_usd,
       median(rent) / median(price) AS gross_yield
FROM (
    SELECT *, lower(trim(payment_period_usd, ' ')) AS period,
           if(period = 'one time', last_price_usd::DOUBLE, NULL) AS price,
           last_price_usd::DOUBLE * CASE period WHEN 'year' THEN 1 WHEN 'month' THEN 12
                                                WHEN 'week' THEN 52 WHEN 'day' THEN 365 END AS rent
    FROM listing_master
)
WHERE listed = 'Listed' AND property_type = 'villa' AND last_price_usd > 0
  AND bedrooms IS NOT NULL AND location <> 'Unknown'
GROUP BY location, bedrooms
HAVING n_sale > 0 AND n_rent > 0

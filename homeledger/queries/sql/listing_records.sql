WITH {{cards_and_attempts}},
prices AS (
    {{page_prices}}
)
SELECT a.run_id, start_ord, page_no, link_pos, a.title, a.code, listed,
       usd.price AS last_price_usd, usd.payment_period AS payment_period_usd,
       idr.price AS last_price_idr, idr.payment_period AS payment_period_idr, location,
       if(a.category = 'rent', 'Unknown', type_of_sale) AS type_of_sale,
       if(a.category = 'rent', 0, lease_years) AS lease_years, a.url,
       if(a.category = 'land', 'land', 'villa') AS property_type,
       if(a.category = 'sale', year_built, 'Unknown') AS year_built,
       if(a.category = 'land', 0, bedrooms) AS bedrooms,
       if(a.category = 'land', 0, bathrooms) AS bathrooms,
       coalesce(land, 0) AS land_size_are,
       CASE a.category WHEN 'sale' THEN sale_building WHEN 'rent' THEN rent_building ELSE 0
       END AS building_size_sqm,
       if(a.category = 'land', 'No', pool) AS pool,
       CASE a.category WHEN 'sale' THEN furnished WHEN 'rent' THEN 'Unknown' ELSE 'Unfurnished'
       END AS furnished
FROM attempts AS a
JOIN page_fields ON page_fields.fragment_id = idr_fragment_id
JOIN ({{furnishing}}) AS labels ON labels.fragment_id = idr_fragment_id
JOIN prices AS usd ON usd.fragment_id = usd_fragment_id AND usd.category = a.category
JOIN prices AS idr ON idr.fragment_id = idr_fragment_id AND idr.category = a.category
WHERE a.attempt = best

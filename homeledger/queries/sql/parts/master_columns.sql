title, code, first_scrape_date, last_scrape_date, listed, original_price_usd, last_price_usd,
payment_period_usd, original_price_idr, last_price_idr, payment_period_idr, location, type_of_sale,
lease_years, url, property_type, year_built, bedrooms, bathrooms, land_size_are, building_size_sqm,
pool, furnished

title, code, listed, last_price_usd, payment_period_usd, last_price_idr, payment_period_idr,
location, type_of_sale, lease_years, url, property_type, year_built, bedrooms, bathrooms,
land_size_are, building_size_sqm, pool, furnished

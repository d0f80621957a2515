SELECT *, last_price_usd / building_size_sqm AS usd_per_sqm
FROM listing_master
WHERE listed = 'Listed' AND property_type = 'villa' AND payment_period_usd = 'one time'
  AND last_price_usd > 0 AND building_size_sqm > 0

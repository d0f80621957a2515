WITH villas AS (
    SELECT *, round(building_size_sqm)::BIGINT AS building,
           round(land_size_are * 100)::BIGINT AS land
    FROM listing_master
    WHERE property_type = 'villa' AND type_of_sale IN ('leasehold', 'freehold')
      AND building_size_sqm > 0 AND building_size_sqm < 1e6
      AND land_size_are > 0 AND land_size_are < 1e6 AND location <> 'Unknown'
),
pairs AS (
    SELECT a.code, b.code AS comparable_code, b.last_price_usd AS comparable_price_usd,
           abs(a.building - b.building) + abs(a.land - b.land) AS distance
    FROM villas AS a JOIN villas AS b USING (location, type_of_sale, bedrooms)
    WHERE a.listed = 'Listed' AND a.code <> b.code
      AND b.payment_period_usd = 'one time' AND b.last_price_usd > 0
)
SELECT code,
       (row_number() OVER (PARTITION BY code ORDER BY distance, comparable_code))::INT AS nearness,
       comparable_code, distance, comparable_price_usd
FROM pairs
QUALIFY nearness <= 5

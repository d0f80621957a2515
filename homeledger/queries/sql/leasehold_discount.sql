WITH villas AS ({{villas_on_sale}} AND location <> 'Unknown'),
freeholds AS (
    SELECT location, median(usd_per_sqm) AS freehold_price
    FROM villas WHERE type_of_sale = 'freehold' GROUP BY location
)
SELECT location, lease_years // 10 * 10 AS lease_band, count(*) AS n_leasehold,
       median(usd_per_sqm) AS median_usd_per_sqm,
       median(last_price_usd / lease_years) AS median_usd_per_year,
       median(usd_per_sqm) / min(freehold_price) AS freehold_ratio
FROM villas LEFT JOIN freeholds USING (location)
WHERE type_of_sale = 'leasehold' AND lease_years > 0
GROUP BY ALL

WITH adverts AS (
    SELECT listing_master.*, coalesce(group_code, code) AS property_code,
           count(*) FILTER (listed = 'Unlisted') OVER (PARTITION BY property_code) > 0 AS readvertised
    FROM listing_master LEFT JOIN ({{duplicate_listing_groups}}) USING (code)
),
offers AS (
    SELECT *, count(*) OVER (PARTITION BY property_code, payment_period_usd) AS n
    FROM adverts WHERE listed = 'Listed' AND last_price_usd > 0
    QUALIFY row_number()
        OVER (PARTITION BY property_code, payment_period_usd ORDER BY last_price_usd, code) = 1
)
SELECT location, property_type, type_of_sale, payment_period_usd, count(*) AS n_properties,
       sum(n)::BIGINT AS n_adverts, count(*) FILTER (readvertised) AS n_readvertised,
       median(last_price_usd::DOUBLE) AS median_price_usd
FROM offers GROUP BY ALL

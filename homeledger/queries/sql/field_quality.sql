WITH cells AS (
    SELECT run_id, property_type,
           unnest(['last_price_usd', 'last_price_idr', 'bedrooms', 'land_size_are',
                   'building_size_sqm', 'location', 'type_of_sale', 'year_built', 'furnished',
                   'title', 'code']) AS field,
           unnest([last_price_usd::VARCHAR, last_price_idr::VARCHAR, bedrooms::VARCHAR,
                   (land_size_are + 0)::VARCHAR, (building_size_sqm + 0)::VARCHAR, location,
                   type_of_sale, year_built, furnished, title, code]) AS cell,
           unnest(['0', '0', '0', '0.0', '0.0', 'Unknown', 'Unknown', 'Unknown', 'Unknown',
                   '', '']) AS fallback
    FROM (SELECT DISTINCT * FROM listings)
),
totals AS (
    SELECT run_id, property_type, field, count(*) AS n_rows, count(*) - count(cell) AS n_null,
           count(*) FILTER (cell = fallback) AS n_fallback,
           count(DISTINCT nullif(cell, fallback)) AS n_distinct,
           (n_null + n_fallback) / n_rows AS missing_share
    FROM cells
    GROUP BY run_id, property_type, field
)
SELECT *,
       lag(missing_share) OVER (PARTITION BY property_type, field ORDER BY run_id) AS previous_share
FROM totals

WITH lives AS (
    SELECT *, date_diff('day', first_scrape_date::DATE, last_scrape_date::DATE)::INT AS days
    FROM listing_master
    WHERE listed IN ('Listed', 'Unlisted') AND first_scrape_date <= last_scrape_date
),
steps AS (
    SELECT property_type, type_of_sale, days_listed, count(*) AS n_at_risk,
           count(*) FILTER (days = days_listed AND listed = 'Unlisted') AS n_delisted,
           count(*) FILTER (days = days_listed AND listed = 'Listed') AS n_censored
    FROM (SELECT DISTINCT property_type, type_of_sale, days AS days_listed FROM lives)
    JOIN lives USING (property_type, type_of_sale)
    WHERE days >= days_listed
    GROUP BY ALL
)
SELECT *, product(1 - n_delisted / n_at_risk)
              OVER (PARTITION BY property_type, type_of_sale ORDER BY days_listed) AS survival
FROM steps

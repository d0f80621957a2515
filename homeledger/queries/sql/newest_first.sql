SELECT 1 + row_number() OVER (ORDER BY first_scrape_date DESC NULLS LAST, code) AS row_no,
       {{master_columns}}
FROM listing_master

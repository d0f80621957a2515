SELECT start_ord, start_url, {{category}} AS category,
       if(category = 'land', 'land', 'villa') AS property_type
FROM start_urls
WHERE category IS NOT NULL

lower(regexp_extract(url, '://([^/?#]*)', 1))

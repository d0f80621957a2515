WITH adverts AS (
    SELECT *, list_distinct(regexp_extract_all(lower(title), '[\p{L}\p{Nd}]+')) AS words
    FROM listing_master
    WHERE land_size_are > 0 AND len(words) > 0
),
pairs AS (
    SELECT a.code AS code_a, b.code AS code_b, len(list_intersect(a.words, b.words)) AS in_both,
           len(list_distinct(a.words || b.words)) AS in_either
    FROM adverts AS a
    JOIN adverts AS b USING (property_type, bedrooms, land_size_are, building_size_sqm)
    WHERE a.code < b.code
)
SELECT code_a, code_b, in_both / in_either AS similarity
FROM pairs
WHERE 10 * in_both >= 7 * in_either

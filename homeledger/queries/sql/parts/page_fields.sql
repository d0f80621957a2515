-- Every field that some category reads from a page; null where it is unreadable.
SELECT *, {{category}} AS fetched_as,
       string_split(facts[1], chr(10))[-1] AS raw_location,
       if(contains(raw_location, '-'), 'Unknown', raw_location) AS location,
       string_split(facts[2], chr(10)) AS status_lines,
       string_split(status_lines[3], ' ')[1] || 'hold' AS type_of_sale,
       string_split(string_split(status_lines[4], '/ ')[2], ' y')[1] AS lease_text,
       if(type_of_sale = 'leasehold',
          TRY_CAST(regexp_extract(lease_text, {{integer_pattern}}, 1) AS INT), 0) AS lease_years,
       type_of_sale IS NOT NULL AND lease_years IS NOT NULL AS tenure_ok,
       string_split(room_nodes[4], chr(10))[2] AS bedroom_text,
       TRY_CAST(regexp_extract(bedroom_text, {{integer_pattern}}, 1) AS INT) AS bedrooms,
       TRY_CAST(regexp_extract(room_nodes[6], {{integer_pattern}}, 1) AS INT) AS bathrooms,
       bedrooms IS NOT NULL AND bathrooms IS NOT NULL AS rooms_ok,
       if(list_contains(facilities, chr(10) || 'poolPool'), 'yes', 'no') AS pool,
       coalesce(contains(desc_items[6], 'Year Built'), false) AS has_year,
       if(has_year, string_split(desc_items[6], ': ')[2], 'Unknown') AS year_built,
       numbers[4] AS land,
       if(has_year, numbers[7], numbers[6]) AS sale_building,
       coalesce(numbers[5], numbers[6]) AS rent_building,
       year_built IS NOT NULL AND land IS NOT NULL AND sale_building IS NOT NULL AS sale_ok,
       land IS NOT NULL AND rent_building IS NOT NULL AS rent_ok,
       string_split(if(has_year, desc_items[8], desc_items[7]), chr(10))[2] AS furniture
FROM (
    SELECT *, [
        if(isfinite(number), number, NULL)
        FOR number IN [
            TRY_CAST(
                regexp_extract(string_split(item, chr(10))[2], {{decimal_pattern}}, 1) AS DOUBLE)
            FOR item IN desc_items]
    ] AS numbers
    FROM fragments
)

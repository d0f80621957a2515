SELECT fragment_id, coalesce(land, 0) AS land_size_are, land IS NULL AS defaulted
FROM (
    {{page_fields}}
) WHERE currency = 'IDR' AND fetched_as = 'land'

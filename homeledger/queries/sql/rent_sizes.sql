SELECT fragment_id, rent_ok AS ok, if(rent_ok, land, NULL) AS land_size_are,
       if(rent_ok, rent_building, NULL) AS building_size_sqm
FROM (
    {{page_fields}}
) WHERE currency = 'IDR' AND fetched_as = 'rent'

SELECT fragment_id, rooms_ok AS ok, if(rooms_ok, bedrooms, NULL) AS bedrooms,
       if(rooms_ok, bathrooms, NULL) AS bathrooms, pool
FROM (
    {{page_fields}}
) WHERE currency = 'IDR' AND fetched_as IN ('sale', 'rent')

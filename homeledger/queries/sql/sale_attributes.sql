SELECT fragment_id, sale_ok AS ok, if(sale_ok, year_built, NULL) AS year_built,
       if(sale_ok, land, NULL) AS land_size_are,
       if(sale_ok, sale_building, NULL) AS building_size_sqm
FROM (
    {{page_fields}}
) WHERE currency = 'IDR' AND fetched_as = 'sale'

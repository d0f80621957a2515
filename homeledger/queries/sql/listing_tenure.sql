SELECT fragment_id, tenure_ok AS ok, if(tenure_ok, type_of_sale, NULL) AS type_of_sale,
       if(tenure_ok, lease_years, NULL) AS lease_years
FROM (
    {{page_fields}}
) WHERE currency = 'IDR'

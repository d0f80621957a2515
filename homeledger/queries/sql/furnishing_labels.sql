WITH page_fields AS (
    {{page_fields}}
)
SELECT fragment_id, furnished FROM ({{furnishing}}) WHERE currency = 'IDR' AND fetched_as = 'sale'

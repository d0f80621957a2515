SELECT fragment_id, url, location FROM (
    {{page_fields}}
) WHERE currency = 'IDR'

SELECT run_id, start_ord, page_no, link_pos, {{record_fields}},
       count(*) OVER (PARTITION BY run_id, code) AS n_cards
FROM (SELECT DISTINCT * FROM listings)
QUALIFY row_number() OVER (PARTITION BY run_id, code ORDER BY start_ord, page_no, link_pos) = 1

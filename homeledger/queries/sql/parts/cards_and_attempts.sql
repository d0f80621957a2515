cards AS (SELECT DISTINCT *, {{category}} AS category FROM links WHERE category IS NOT NULL),
page_fields AS (
    {{page_fields}}
),
attempts AS (
    SELECT cards.*, pairs.* EXCLUDE (run_id, url),
           price_text_usd IS NULL OR price_text_idr IS NULL AS unpriced,
           CASE WHEN pairs.title IS NULL THEN 'title'
                WHEN pairs.code IS NULL THEN 'code'
                WHEN NOT tenure_ok THEN 'tenure'
                WHEN category = 'sale' AND NOT rooms_ok THEN 'rooms'
                WHEN category = 'sale' AND NOT sale_ok THEN 'attributes'
                WHEN category = 'rent' AND unpriced THEN 'price'
                WHEN category = 'rent' AND NOT rooms_ok THEN 'rooms'
                WHEN category = 'rent' AND NOT rent_ok THEN 'attributes'
                WHEN category = 'land' AND unpriced THEN 'price'
           END AS reject_reason,
           min(pairs.attempt) FILTER (reject_reason IS NULL)
               OVER (PARTITION BY cards.run_id, start_ord, page_no, link_pos) AS best
    FROM cards
    JOIN ({{pair_currencies}}) AS pairs ON pairs.run_id = cards.run_id AND pairs.url = cards.url
    JOIN page_fields ON fragment_id = idr_fragment_id
)

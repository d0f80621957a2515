WITH records AS ({{listing_records}}),
reasons AS (
    SELECT run_id, start_ord, page_no, link_pos, arg_max(reject_reason, attempt) AS reason
    FROM ({{rejected_listings}})
    GROUP BY ALL
),
first_cards AS (
    FROM ({{first_good_attempt}})
    WHERE run_id = (SELECT min(run_id) FROM links SEMI JOIN crawl_runs USING (run_id))
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY start_ord, page_no, link_pos) = 1
)
SELECT master.code, first_cards.run_id, master.url,
       if(records.code IS NULL, reason, 'other_code') AS cause, records.code AS new_code
FROM first_cards
LEFT JOIN records USING (run_id, start_ord, page_no, link_pos)
LEFT JOIN reasons USING (run_id, start_ord, page_no, link_pos)
JOIN listing_master AS master ON master.url = first_cards.url
WHERE master.listed = 'Listed'
  AND NOT EXISTS (FROM records AS r WHERE r.run_id = first_cards.run_id AND r.code = master.code)

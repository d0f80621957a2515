WITH {{cards_and_attempts}}
SELECT run_id, start_ord, page_no, link_pos, attempt, url, category, reject_reason
FROM attempts
WHERE best IS NULL OR attempt < best
UNION ALL
SELECT run_id, start_ord, page_no, link_pos, 0, url, category, 'capture'
FROM cards ANTI JOIN attempts USING (run_id, start_ord, page_no, link_pos)

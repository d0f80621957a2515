SELECT run_id, start_ord, page_no, link_pos, url, category, attempt, usd_fragment_id,
       idr_fragment_id, code
FROM (SELECT DISTINCT *, {{category}} AS category FROM links WHERE category IS NOT NULL)
LEFT JOIN ({{pair_currencies}}) USING (run_id, url)

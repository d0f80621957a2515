WITH {{cards_and_attempts}}
SELECT run_id, start_ord, page_no, link_pos, cards.url, cards.category, min(best) AS attempt,
       min(idr_fragment_id) FILTER (attempt = best) AS idr_fragment_id,
       min(listed) FILTER (attempt = best) AS listed,
       count(attempt)::INT AS n_pairs,
       (count(attempt) FILTER (best IS NULL OR attempt < best))::INT AS n_failed
FROM cards LEFT JOIN attempts USING (run_id, start_ord, page_no, link_pos)
GROUP BY ALL

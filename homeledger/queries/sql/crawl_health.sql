SELECT run_id, start_ord, first(category ORDER BY page_no, link_pos) AS category,
       count(*) AS n_cards, count(DISTINCT url) AS n_urls, count(attempt) AS n_records,
       count(*) FILTER (n_pairs = 0) AS n_unfetched,
       n_cards - n_records - n_unfetched AS n_rejected,
       count(*) FILTER (attempt > 0) AS n_retried,
       count(*) FILTER (listed = 'Unlisted') AS n_redirected,
       sum(n_failed)::BIGINT AS n_failed_attempts, n_records / n_cards AS success_rate
FROM ({{first_good_attempt}})
GROUP BY run_id, start_ord

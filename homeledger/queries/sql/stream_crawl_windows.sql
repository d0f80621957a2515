SELECT {{host}} AS host, time_bucket(INTERVAL 10 MINUTES, fetched_at) AS window_start,
       count(*) AS n_fetches, count(*) - count(html) AS n_failed,
       count(*) FILTER (attempt > 0) AS n_retries,
       count(*) FILTER (final_url <> url) AS n_redirected,
       coalesce(sum(strlen(html)), 0)::BIGINT AS html_bytes
FROM (SELECT DISTINCT * FROM captures)
GROUP BY ALL

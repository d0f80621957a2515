WITH versions AS (
    SELECT copied_at, (row_number() OVER by_time)::INT AS version,
           coalesce(lead(copied_at) OVER by_time > TIMESTAMP '2024-05-15', true) AS kept
    FROM (SELECT DISTINCT copied_at FROM master_backups)
    WINDOW by_time AS (ORDER BY copied_at)
),
published AS (FROM master_backups JOIN versions USING (copied_at))
SELECT version, copied_at AS published_at, kept, if(kept, count(*), NULL) AS n_rows,
       count(*) FILTER (code NOT IN (SELECT code FROM published WHERE kept)) AS n_codes_lost
FROM published GROUP BY version, copied_at, kept

WITH today AS (SELECT max(run_ts)::DATE AS backup_date FROM crawl_runs HAVING count(*) > 0)
SELECT backup_date, 'Backup ' || backup_date AS label, {{master_columns}}
FROM (
    FROM listing_master, today
    UNION ALL BY NAME
    SELECT *, copied_at::DATE AS backup_date
    FROM master_backups
    WHERE copied_at::DATE NOT IN (FROM today)
    QUALIFY copied_at = max(copied_at) OVER (PARTITION BY copied_at::DATE)
)

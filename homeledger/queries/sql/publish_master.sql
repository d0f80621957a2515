WITH published AS (
    SELECT dense_rank() OVER (ORDER BY copied_at) AS version, code, listed FROM master_backups
    UNION ALL
    SELECT (SELECT count(DISTINCT copied_at) + 1 FROM master_backups), code, listed
    FROM listing_master
),
sizes AS (
    SELECT n::INT AS version, count(this.code) AS n_rows,
           count(*) FILTER (this.listed = 'Listed') AS n_listed, count(earlier.code) AS n_kept
    FROM (SELECT unnest(range(1, count(DISTINCT copied_at) + 2)) AS n FROM master_backups)
    LEFT JOIN published AS this ON this.version = n
    LEFT JOIN published AS earlier ON earlier.version = n - 1 AND earlier.code = this.code
    GROUP BY n
)
SELECT version, n_rows, n_listed, n_rows - n_kept AS n_added,
       lag(n_rows, 1, 0) OVER (ORDER BY version) - n_kept AS n_removed,
       version = max(version) OVER () AS is_current
FROM sizes

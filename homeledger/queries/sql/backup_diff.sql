WITH steps AS (
    SELECT copied_at, lag(copied_at) OVER (ORDER BY copied_at) AS previous_copied_at
    FROM (SELECT DISTINCT copied_at FROM master_backups)
    QUALIFY previous_copied_at IS NOT NULL
),
cells AS (
    FROM (SELECT copied_at, COLUMNS(* EXCLUDE (copied_at))::VARCHAR FROM master_backups)
    UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(* EXCLUDE (copied_at, code))))
),
later AS (SELECT *, true AS present FROM steps JOIN cells USING (copied_at)),
earlier AS (
    SELECT steps.*, code, name, cell, true AS present
    FROM steps JOIN cells ON cells.copied_at = previous_copied_at
)
SELECT copied_at, code, previous_copied_at,
       CASE WHEN earlier.present IS NULL THEN 'added'
            WHEN later.present IS NULL THEN 'removed' ELSE 'changed' END AS change,
       coalesce(list(name ORDER BY name) FILTER (earlier.present AND later.present), [])
           AS changed_columns
FROM later FULL JOIN earlier USING (copied_at, previous_copied_at, code, name)
WHERE earlier.present IS NULL OR later.present IS NULL OR later.cell IS DISTINCT FROM earlier.cell
GROUP BY ALL

WITH grid AS (
    FROM (SELECT DISTINCT copied_at FROM master_backups), (SELECT DISTINCT code FROM master_backups)
),
checked AS (
    SELECT grid.copied_at, grid.code,
           was.code IS NOT NULL AND this.code IS NULL AS code_lost,
           this.code IS NOT NULL AND (
               nullif(was.first_scrape_date, this.first_scrape_date) IS NOT NULL
               OR nullif(was.original_price_usd, this.original_price_usd) IS NOT NULL
               OR nullif(was.original_price_idr, this.original_price_idr) IS NOT NULL
           ) AS origin_changed,
           this.last_scrape_date < was.last_scrape_date AS date_went_back,
           this.first_scrape_date > this.last_scrape_date AS dates_inverted,
           this.code IS NOT NULL AND coalesce(this.listed, '') NOT IN ('Listed', 'Unlisted')
               AS bad_status
    FROM grid
    LEFT JOIN master_backups AS this ON this.code = grid.code AND this.copied_at = grid.copied_at
    ASOF LEFT JOIN master_backups AS was ON was.code = grid.code AND was.copied_at < grid.copied_at
)
SELECT copied_at, code, rule
FROM (UNPIVOT checked ON COLUMNS(* EXCLUDE (copied_at, code)) INTO NAME rule VALUE broken)
WHERE broken

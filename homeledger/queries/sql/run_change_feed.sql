WITH {{runs_and_sightings}},
grid AS (
    SELECT run_id, code, last_price_usd AS new_price_usd,
           coalesce(listed = 'Listed', false) AS live,
           lag(last_price_usd IGNORE NULLS) OVER by_code AS old_price_usd,
           coalesce(lag(listed) OVER by_code = 'Listed', false) AS was_live
    FROM (FROM runs, (SELECT DISTINCT code FROM sightings))
    LEFT JOIN sightings USING (run_id, code)
    WINDOW by_code AS (PARTITION BY code ORDER BY run_id)
)
SELECT run_id, code, change, old_price_usd, new_price_usd
FROM grid, (VALUES ('new'), ('delisted'), ('relisted'), ('repriced')) AS kinds (change)
WHERE CASE change
    WHEN 'new' THEN new_price_usd IS NOT NULL AND old_price_usd IS NULL
    WHEN 'delisted' THEN was_live AND NOT live
    WHEN 'relisted' THEN live AND NOT was_live AND old_price_usd IS NOT NULL
    ELSE new_price_usd <> old_price_usd
END

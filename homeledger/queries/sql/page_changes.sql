WITH chosen AS (
    FROM fragments
    WHERE currency = 'USD' AND title IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_id, url ORDER BY attempt, fragment_id) = 1
),
compared AS (
    SELECT a.run_id, a.url, b.run_id AS previous_run_id, [
        name FOR name IN [
            if(a.code IS DISTINCT FROM b.code, 'code', NULL),
            if(a.desc_items IS DISTINCT FROM b.desc_items, 'desc_items', NULL),
            if(a.facilities IS DISTINCT FROM b.facilities, 'facilities', NULL),
            if(a.facts IS DISTINCT FROM b.facts, 'facts', NULL),
            if(a.price_text IS DISTINCT FROM b.price_text, 'price_text', NULL),
            if(a.room_nodes IS DISTINCT FROM b.room_nodes, 'room_nodes', NULL),
            if(a.title IS DISTINCT FROM b.title, 'title', NULL)]
        IF name IS NOT NULL AND b.run_id IS NOT NULL
    ] AS changed_columns
    FROM chosen AS a ASOF LEFT JOIN chosen AS b ON b.url = a.url AND b.run_id < a.run_id
)
SELECT run_id, url, previous_run_id,
       CASE WHEN previous_run_id IS NULL THEN 'first'
            WHEN len(changed_columns) > 0 THEN 'changed' ELSE 'same' END AS status,
       changed_columns
FROM compared

WITH RECURSIVE duplicates AS ({{duplicate_listing_pairs}}),
edges (code, other) AS (
    SELECT code_a, code_b FROM duplicates UNION ALL SELECT code_b, code_a FROM duplicates
),
reached (code, other) AS (
    SELECT code, code FROM edges
    UNION
    SELECT reached.code, edges.other FROM reached JOIN edges ON edges.code = reached.other
)
SELECT code, min(other) AS group_code, count(*) AS n_codes FROM reached GROUP BY code

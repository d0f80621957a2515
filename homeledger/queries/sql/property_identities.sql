WITH RECURSIVE uses AS (
    SELECT DISTINCT code, url FROM listings WHERE listed = 'Listed' AND code <> ''
),
reached (code, other) AS (
    SELECT code, code FROM uses
    UNION
    SELECT reached.code, b.code
    FROM reached JOIN uses AS a ON a.code = reached.other JOIN uses AS b ON b.url = a.url
),
identities AS (SELECT code, min(other) AS identity_code FROM reached GROUP BY code)
SELECT code, identity_code, n_codes, n_urls
FROM identities
JOIN (
    SELECT identity_code, count(DISTINCT code) AS n_codes, count(DISTINCT url) AS n_urls
    FROM identities JOIN uses USING (code)
    GROUP BY identity_code
) USING (identity_code)

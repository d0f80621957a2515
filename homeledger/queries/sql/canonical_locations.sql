WITH spelled AS (
    SELECT url, string_split(facts[1], chr(10))[-1] AS raw_location,
           regexp_replace(split_part(raw_location, '-', 1), {{outer_space}}, '', 'g') AS stem
    FROM fragments
    WHERE currency = 'IDR' AND len(facts) > 0
),
favourites AS (
    SELECT stem, first_value(stem) OVER (
               PARTITION BY lower(stem) ORDER BY count(DISTINCT url) DESC, stem) AS favourite
    FROM spelled
    GROUP BY stem
)
SELECT raw_location, if(favourite = '', 'Unknown', favourite) AS canonical_location,
       count(DISTINCT url) AS n_urls
FROM spelled JOIN favourites USING (stem)
GROUP BY ALL

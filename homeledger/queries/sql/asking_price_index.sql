WITH {{runs_and_sightings}},
priced AS (FROM sightings WHERE listed = 'Listed' AND last_price_usd > 0),
steps AS (
    SELECT location, property_type, later.run_id, count(*) AS n_matches,
           geomean(later.last_price_usd / earlier.last_price_usd) AS link
    FROM priced AS later
    JOIN priced AS earlier USING (code, location, property_type, payment_period_usd)
    WHERE later.run_no = earlier.run_no + 1
      AND later.last_price_usd / earlier.last_price_usd BETWEEN 0.5 AND 2
    GROUP BY ALL
)
SELECT *, 100 * product(link)
              OVER (PARTITION BY location, property_type ORDER BY run_id) AS price_index
FROM steps

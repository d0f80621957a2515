WITH {{runs_and_sightings}},
states AS (
    SELECT grid.code, grid.run_ts AS valid_from,
           if(s.run_no = grid.run_no, s.listed, 'Unlisted') AS listed,
           last_price_usd, payment_period_usd, title, location, url
    FROM (FROM runs, (SELECT DISTINCT code FROM sightings)) AS grid
    ASOF JOIN sightings AS s ON s.code = grid.code AND s.run_no <= grid.run_no
),
changes AS (
    FROM (SELECT *, (listed, last_price_usd, payment_period_usd, title, location, url) AS state
          FROM states)
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY code ORDER BY valid_from)
)
SELECT code, (row_number() OVER by_code)::INT AS version_no, valid_from,
       lead(valid_from) OVER by_code AS valid_to,
       listed, last_price_usd, payment_period_usd, title, location, url
FROM changes
WINDOW by_code AS (PARTITION BY code ORDER BY valid_from)

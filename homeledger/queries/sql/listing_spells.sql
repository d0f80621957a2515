WITH {{runs_and_sightings}},
live AS (
    SELECT *, run_no - lag(run_no) OVER (PARTITION BY code ORDER BY run_no) - 1 AS away
    FROM sightings WHERE listed = 'Listed'
),
numbered AS (
    SELECT *, count(*) FILTER (away IS DISTINCT FROM 0)
                  OVER (PARTITION BY code ORDER BY run_no) AS spell_no
    FROM live
)
SELECT code, spell_no::INT AS spell_no, min(run_ts) AS first_ts, max(run_ts) AS last_ts,
       count(*)::INT AS n_runs, arg_min(last_price_usd, run_no) AS first_price_usd,
       arg_max(last_price_usd, run_no) AS last_price_usd, nullif(max(away), 0)::INT AS runs_away,
       max(run_no) = (SELECT max(run_no) FROM runs) AS is_open
FROM numbered
GROUP BY code, numbered.spell_no

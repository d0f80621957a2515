WITH {{runs_and_sightings}}
SELECT {{master_columns}}
FROM (SELECT * REPLACE ('Unlisted' AS listed) FROM listing_master)
WHERE EXISTS (FROM runs) AND code NOT IN (SELECT code FROM sightings WHERE run_no = 1)

{{merged_rows}}
SELECT {{master_columns}}
FROM (
    SELECT * REPLACE (if(run_id = (SELECT max(run_id) FROM batch), listed, 'Unlisted') AS listed)
    FROM merged
    UNION ALL BY NAME
    SELECT * REPLACE (if(EXISTS (FROM batch), 'Unlisted', listed) AS listed)
    FROM previous WHERE code NOT IN (SELECT code FROM batch)
)

WITH {{runs_and_sightings}},
batch AS (FROM sightings WHERE run_no = 1),
previous AS (FROM listing_master),
{{merged_rows}}
SELECT run_id, {{master_columns}} FROM merged

WITH {{runs_and_sightings}},
batch AS (FROM sightings),
previous AS (FROM listing_master),
{{merged_master}}

WITH ballots AS (SELECT * EXCLUDE (record_id, change_id) FROM {merge_ballot_changes})
SELECT * FROM {backfill_precinct_reports}

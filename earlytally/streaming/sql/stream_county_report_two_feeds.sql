WITH updated AS (SELECT * EXCLUDE (last_update_id) FROM {upsert_voter_file})
SELECT * FROM (
    WITH ballots AS (SELECT * EXCLUDE (record_id, change_id) FROM {merge_ballot_changes}),
    voters AS (SELECT * FROM updated)
    SELECT * FROM {county_report}
)

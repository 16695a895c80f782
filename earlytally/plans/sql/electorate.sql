-- Every master record with its standing in the active election.
SELECT m.*, k.election_name IS NOT NULL AS has_ballot, k.channel,
    coalesce(k.voted, false) AS voted, coalesce(k.outstanding, false) AS outstanding
FROM {voter_master} AS m
LEFT JOIN {active_records} AS k ON m.state_file_id = k.identification_number

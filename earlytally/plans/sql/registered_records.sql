-- The kept records of all elections with their voter's master record, if any.
SELECT k.*, m.state_file_id, m.county_name AS file_county, m.precinct_name AS file_precinct,
    coalesce(m.party, 'Unknown') AS party,
    k.election_name = (SELECT election_name FROM {active_election} WHERE is_active) AS is_active
FROM {kept_records} AS k
LEFT JOIN {voter_master} AS m ON m.state_file_id = k.identification_number

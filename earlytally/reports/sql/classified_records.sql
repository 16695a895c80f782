-- The classified ballots of all elections.
SELECT k.election_name, k.identification_number, v.voter_file_id, k.ballot_receipt_date,
    coalesce(v.county_name, l.county_name) AS county_name,
    coalesce(v.precinct_name, k.precinct_name) AS precinct_name,
    coalesce(v.party, 'Unknown') AS party, k.channel, k.voted, k.outstanding
FROM {kept_records} AS k
LEFT JOIN {voter_parties} AS v ON v.state_file_id = k.identification_number
LEFT JOIN localities AS l ON l.locality_name = k.locality_name

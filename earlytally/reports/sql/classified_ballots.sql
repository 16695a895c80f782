SELECT * EXCLUDE (election_name)
FROM {classified_records}
WHERE election_name = (SELECT election_name FROM {active_election} WHERE is_active)

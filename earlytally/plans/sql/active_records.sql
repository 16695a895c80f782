-- The kept records of the active election.
SELECT *
FROM {kept_records}
WHERE election_name = (SELECT election_name FROM {active_election} WHERE is_active)

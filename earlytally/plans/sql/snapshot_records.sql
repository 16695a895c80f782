-- The kept records of each snapshot. Tagging the election keeps the snapshots apart.
WITH ballots AS (
    SELECT * REPLACE (snapshot_id || ':' || election_name AS election_name),
        election_name AS election
    FROM ballot_snapshots
)
SELECT * EXCLUDE (election) REPLACE (election AS election_name) FROM {kept_records}

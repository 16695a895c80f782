-- The precinct report of each complete snapshot, treating the snapshot as an election.
WITH ballots AS (
    SELECT * REPLACE (snapshot_id::VARCHAR AS election_name)
    FROM ballot_snapshots SEMI JOIN {snapshot_elections} USING (snapshot_id, election_name)
)
SELECT ElectionName::BIGINT AS snapshot_id, * EXCLUDE (ElectionName)
FROM {backfill_precinct_reports}

WITH incoming AS (
    SELECT * EXCLUDE (snapshot_id)
    FROM ballot_snapshots
    WHERE snapshot_id = (SELECT max(snapshot_id) FROM snapshot_manifests)
        AND election_name IS NOT NULL
)
SELECT * FROM ballots ANTI JOIN incoming USING (election_name)
UNION ALL
SELECT * FROM incoming

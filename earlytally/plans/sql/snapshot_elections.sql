-- The active election of each complete snapshot that names one.
SELECT snapshot_id, election_name
FROM ballot_snapshots
WHERE election_name IS NOT NULL AND snapshot_id IN (SELECT snapshot_id FROM snapshot_manifests)
GROUP BY snapshot_id, election_name
QUALIFY row_number() OVER (
    PARTITION BY snapshot_id ORDER BY max(ballot_receipt_date) DESC NULLS LAST, election_name
) = 1

WITH logs AS (
    SELECT snapshot_id, basis, c.*
    FROM ballot_changes AS c, {complete_snapshots}, (VALUES ('known'), ('actual')) AS bases(basis)
    WHERE if(basis = 'known', arrived_at, changed_at) <= taken_at
    QUALIFY row_number() OVER (
        PARTITION BY snapshot_id, basis, record_id ORDER BY changed_at DESC, change_id DESC
    ) = 1 AND op != 'D'
),
lists AS (
    SELECT * FROM logs
    UNION ALL BY NAME
    SELECT *, 'copied' AS basis
    FROM ballot_snapshots SEMI JOIN snapshot_manifests USING (snapshot_id)
),
-- Tagging the election keeps the lists apart.
kept AS (
    WITH ballots AS (
        SELECT * REPLACE (snapshot_id || basis || election_name AS election_name),
            election_name AS election
        FROM lists
    )
    SELECT *, to_json(
        [ballot_status, ballot_receipt_date::VARCHAR, ongoing, locality_name, precinct_name]
    )::VARCHAR AS record
    FROM {resolved_ballots}
),
compared AS (
    SELECT snapshot_id, election AS election_name, identification_number,
        max(record) FILTER (basis = 'copied') AS copied,
        max(record) FILTER (basis = 'known') AS known,
        max(record) FILTER (basis = 'actual') AS actual
    FROM kept
    GROUP BY 1, 2, 3
)
SELECT snapshot_id, election_name, (coalesce(copied, known) ->> 3) AS locality_name,
    CASE
        WHEN copied IS NOT DISTINCT FROM known THEN 'agrees'
        WHEN copied IS NOT DISTINCT FROM actual THEN 'in_transit'
        WHEN actual IS NULL THEN 'missing_from_log'
        WHEN copied IS NULL THEN 'missing_from_snapshot'
        ELSE 'differs'
    END AS finding,
    count(*) AS voter_count
FROM compared
WHERE coalesce(copied, known) IS NOT NULL
GROUP BY ALL

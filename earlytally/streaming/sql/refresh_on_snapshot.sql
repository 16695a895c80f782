WITH clock AS (
    SELECT snapshot_id, taken_at AS now
    FROM {complete_snapshots} SEMI JOIN {snapshot_elections} USING (snapshot_id)
    QUALIFY snapshot_id = max(snapshot_id) OVER ()
),
ballots AS (
    SELECT * EXCLUDE (snapshot_id) FROM ballot_snapshots SEMI JOIN clock USING (snapshot_id)
)
SELECT (SELECT snapshot_id FROM clock) AS snapshot_id, *
FROM {published_fields}
WHERE EXISTS (SELECT * FROM clock)

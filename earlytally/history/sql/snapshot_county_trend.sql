WITH counties AS (
    SELECT snapshot_id, CountyName, sum(COLUMNS(['VotedCount', 'OutCount']))::BIGINT
    FROM {snapshot_precincts}
    WHERE CountyName IS NOT NULL
    GROUP BY snapshot_id, CountyName
),
steps AS (
    SELECT *, election_name = lag(election_name) OVER (ORDER BY snapshot_id) AS continues
    FROM {complete_snapshots} LEFT JOIN {snapshot_elections} USING (snapshot_id)
)
SELECT n.snapshot_id AS SnapshotId, election_name AS ElectionName, n.CountyName,
    n.VotedCount, n.OutCount,
    if(continues, n.VotedCount - coalesce(o.VotedCount, 0), NULL) AS VotedChange,
    if(continues, n.OutCount - coalesce(o.OutCount, 0), NULL) AS OutChange
FROM counties AS n
JOIN steps AS s ON s.snapshot_id = n.snapshot_id
LEFT JOIN counties AS o ON o.snapshot_id = s.previous_id AND o.CountyName = n.CountyName

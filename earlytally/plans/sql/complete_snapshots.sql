-- The announced snapshots, each with the one before it.
SELECT *,
    lag(snapshot_id) OVER (ORDER BY snapshot_id) AS previous_id,
    lag(taken_at) OVER (ORDER BY snapshot_id) AS previous_taken_at
FROM (SELECT DISTINCT snapshot_id, taken_at FROM snapshot_manifests)

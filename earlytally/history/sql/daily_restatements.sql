SELECT s.snapshot_id, election_name, receipt_day,
    count(*) FILTER (r.snapshot_id = s.previous_id) AS old_count,
    count(*) FILTER (r.snapshot_id = s.snapshot_id) AS new_count,
    new_count - old_count AS revision
FROM {complete_snapshots} AS s
JOIN {snapshot_records} AS r ON r.snapshot_id IN (s.previous_id, s.snapshot_id)
WHERE voted AND receipt_day < s.previous_taken_at::DATE
GROUP BY s.snapshot_id, election_name, receipt_day
HAVING revision != 0

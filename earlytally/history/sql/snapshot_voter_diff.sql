WITH records AS (SELECT * FROM {snapshot_records}),
steps AS (SELECT * FROM {complete_snapshots} WHERE previous_id IS NOT NULL),
earlier AS (
    SELECT r.* REPLACE (s.snapshot_id AS snapshot_id)
    FROM records AS r JOIN steps AS s ON s.previous_id = r.snapshot_id
),
later AS (SELECT * FROM records SEMI JOIN steps USING (snapshot_id))
SELECT coalesce(n.snapshot_id, o.snapshot_id) AS snapshot_id,
    coalesce(n.election_name, o.election_name) AS election_name,
    coalesce(n.identification_number, o.identification_number) AS identification_number,
    CASE
        WHEN o.snapshot_id IS NULL THEN 'added'
        WHEN n.snapshot_id IS NULL THEN 'removed'
        ELSE 'changed'
    END AS change_kind,
    o.ballot_status AS old_status, o.ballot_receipt_date AS old_receipt,
    n.ballot_status AS new_status, n.ballot_receipt_date AS new_receipt
FROM earlier AS o
FULL JOIN later AS n
    ON n.snapshot_id = o.snapshot_id AND n.election_name = o.election_name
    AND n.identification_number IS NOT DISTINCT FROM o.identification_number
WHERE old_status IS DISTINCT FROM new_status OR old_receipt IS DISTINCT FROM new_receipt

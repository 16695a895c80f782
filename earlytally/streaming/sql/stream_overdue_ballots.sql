SELECT *
FROM (
    SELECT record_id, election_name, identification_number, changed_at AS issued_at,
        changed_at + INTERVAL 21 DAYS AS due_at
    FROM {issues}
) AS i
WHERE due_at < (SELECT max(changed_at) FROM ballot_changes) AND NOT EXISTS (
    SELECT *
    FROM ballot_changes AS c
    WHERE c.record_id = i.record_id AND c.changed_at BETWEEN i.issued_at AND i.due_at
        AND (c.ballot_receipt_date IS NOT NULL OR c.ballot_status = 'Deleted' OR c.op = 'D')
)

WITH steps AS (
    SELECT *, op != 'D' AND (
        coalesce(lag(op) OVER in_order, 'D') = 'D'
        OR ballot_status IS DISTINCT FROM lag(ballot_status) OVER in_order
        OR ballot_receipt_date IS DISTINCT FROM lag(ballot_receipt_date) OVER in_order
    ) AS opens
    FROM (SELECT DISTINCT * FROM ballot_changes)
    WINDOW in_order AS (PARTITION BY record_id ORDER BY changed_at, change_id)
)
SELECT record_id, count(*) FILTER (opens) OVER in_order AS version_no,
    ballot_status, ballot_receipt_date,
    changed_at AS valid_from, lead(changed_at) OVER in_order AS valid_to
FROM steps
WHERE opens OR op = 'D'
WINDOW in_order AS (PARTITION BY record_id ORDER BY changed_at, change_id)
QUALIFY opens AND version_no > 0

SELECT *, first(record_id) OVER in_order AS first_record_id,
    first(returned_at) OVER in_order AS first_returned_at
FROM (
    SELECT election_name, identification_number, record_id, min(changed_at) AS returned_at
    FROM ballot_changes
    WHERE op != 'D' AND election_name IS NOT NULL AND identification_number IS NOT NULL
        AND ballot_status IN ('Marked', 'Pre-Processed', 'On Machine')
        AND ballot_receipt_date IS NOT NULL
    GROUP BY ALL
)
WINDOW in_order AS (
    PARTITION BY election_name, identification_number ORDER BY returned_at, record_id
)
QUALIFY record_id != first_record_id

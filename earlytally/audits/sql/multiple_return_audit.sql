SELECT election_name, identification_number,
    count(DISTINCT (ballot_status = 'On Machine', ballot_receipt_date)) AS return_count,
    min(ballot_receipt_date) AS first_receipt, max(ballot_receipt_date) AS last_receipt,
    count(DISTINCT ballot_status = 'On Machine') = 2 AS both_channels,
    count(DISTINCT locality_name) AS locality_count
FROM ballots
WHERE election_name IS NOT NULL AND identification_number IS NOT NULL
    AND ballot_status IN ('Marked', 'Pre-Processed', 'On Machine')
    AND ballot_receipt_date IS NOT NULL
GROUP BY ALL
HAVING return_count > 1

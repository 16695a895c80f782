SELECT election_name, locality_name, n AS voted,
    receipts[(n + 3) // 4] AS quarter_at,
    receipts[(n + 1) // 2] AS half_at,
    receipts[(9 * n + 9) // 10] AS ninety_at
FROM (
    SELECT election_name, locality_name, count(*) AS n,
        list(ballot_receipt_date ORDER BY ballot_receipt_date) AS receipts
    FROM {kept_records}
    WHERE voted
    GROUP BY ALL
)

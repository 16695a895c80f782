SELECT election_name, max(ballot_receipt_date) AS last_receipt,
    row_number() OVER (ORDER BY max(ballot_receipt_date) DESC NULLS LAST, election_name) = 1
        AS is_active
FROM ballots
WHERE election_name IS NOT NULL
GROUP BY election_name

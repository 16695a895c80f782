SELECT *
FROM ballots
WHERE election_name IS NOT NULL AND ballot_status NOT IN ('Deleted', 'Not Issued')
QUALIFY row_number() OVER (
    PARTITION BY election_name, identification_number
    ORDER BY
        list_position(['Marked', 'Pre-Processed', 'On Machine', 'Unmarked'], ballot_status)
            NULLS LAST,
        ballot_receipt_date DESC NULLS LAST, ongoing DESC NULLS LAST,
        locality_name NULLS LAST, precinct_name NULLS LAST, ballot_status
) = 1

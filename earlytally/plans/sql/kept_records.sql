-- The kept records of all elections with their channel and flags.
SELECT *,
    CASE
        WHEN ballot_status = 'On Machine' THEN 'InPerson'
        WHEN ballot_status IN ('Marked', 'Pre-Processed') THEN 'Mail'
    END AS channel,
    channel IS NOT NULL AND ballot_receipt_date IS NOT NULL AS voted,
    ballot_receipt_date IS NULL AND ongoing IS NOT DISTINCT FROM 'True' AS outstanding,
    ballot_receipt_date::DATE AS receipt_day
FROM {resolved_ballots}

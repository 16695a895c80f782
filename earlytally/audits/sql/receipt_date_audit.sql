SELECT election_name, locality_name,
    CASE
        WHEN receipt_day > DATE '2026-04-25' THEN 'future'
        WHEN receipt_day = DATE '2026-04-25' THEN 'today'
        WHEN start_date IS NULL THEN 'no_calendar'
        WHEN receipt_day < start_date THEN 'before_start'
        WHEN receipt_day > election_day THEN 'after_election'
        ELSE 'in_window'
    END AS timing,
    count(*) AS voted,
    min(ballot_receipt_date) AS first_receipt, max(ballot_receipt_date) AS last_receipt
FROM {kept_records} AS k LEFT JOIN elections USING (election_name)
WHERE k.voted
GROUP BY ALL

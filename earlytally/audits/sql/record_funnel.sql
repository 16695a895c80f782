SELECT election_name, locality_name, fate, count(*) AS record_count
FROM (
    SELECT election_name, locality_name,
        CASE
            WHEN election_name IS NULL THEN 'no_election'
            WHEN ballot_status IS NULL THEN 'no_status'
            WHEN ballot_status IN ('Deleted', 'Not Issued') THEN 'void'
            ELSE 'superseded'
        END AS fate
    FROM (SELECT * FROM ballots EXCEPT ALL SELECT * FROM {resolved_ballots})
    UNION ALL
    SELECT election_name, locality_name,
        CASE
            WHEN voted THEN 'voted'
            WHEN ballot_receipt_date IS NOT NULL THEN 'uncounted'
            WHEN outstanding THEN 'outstanding'
            ELSE 'unreturned'
        END
    FROM {kept_records}
)
GROUP BY ALL

WITH setbacks AS (
    SELECT election_name, identification_number, record_id, ballot_status AS setback_status,
        changed_at AS setback_at
    FROM ballot_changes
    WHERE op != 'D' AND election_name IS NOT NULL AND identification_number IS NOT NULL
        AND ballot_receipt_date IS NOT NULL
        AND ballot_status NOT IN ('Marked', 'Pre-Processed', 'On Machine', 'Deleted', 'Not Issued')
    QUALIFY row_number() OVER (
        PARTITION BY election_name, identification_number ORDER BY changed_at, change_id
    ) = 1
),
final AS (
    SELECT *, ballot_receipt_date IS NOT NULL
        AND ballot_status IN ('Marked', 'Pre-Processed', 'On Machine') AS voted
    FROM {merge_ballot_changes}
),
cases AS (
    SELECT s.*, CASE
        WHEN bool_or(voted AND f.record_id = s.record_id) THEN 'cured'
        WHEN bool_or(voted) THEN 'other_ballot'
        WHEN bool_or(ballot_status NOT IN ('Deleted', 'Not Issued')) THEN 'open'
        ELSE 'withdrawn'
    END AS outcome
    FROM setbacks AS s LEFT JOIN final AS f USING (election_name, identification_number)
    GROUP BY ALL
)
SELECT cases.*, county_name, coalesce(party, 'Unknown') AS party
FROM cases LEFT JOIN {voter_master} ON state_file_id = identification_number

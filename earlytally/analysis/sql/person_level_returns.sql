WITH votes AS (
    SELECT election_name, locality_name, row_number() OVER (
        PARTITION BY election_name, coalesce(person_id, identification_number)
        ORDER BY ballot_receipt_date, identification_number
    ) AS nth
    FROM {kept_records}
    LEFT JOIN {voter_identity_clusters} ON state_file_id = identification_number
    WHERE voted AND identification_number IS NOT NULL
)
SELECT election_name, locality_name, count(*) AS voted_ids,
    count(*) FILTER (nth = 1) AS voted_persons, count(*) FILTER (nth > 1) AS double_counted
FROM votes
GROUP BY ALL

WITH updates AS (WITH voters AS (SELECT * FROM voter_updates) SELECT * FROM {voter_parties})
SELECT identification_number, ballot_receipt_date, update_id,
    CASE WHEN op IS NULL THEN file_county WHEN op != 'D' THEN u.county_name END AS county_name,
    CASE WHEN op IS NULL THEN r.party WHEN op != 'D' THEN u.party ELSE 'Unknown' END AS party
FROM {registered_records} AS r
LEFT JOIN updates AS u
    ON u.state_file_id = identification_number AND changed_at <= ballot_receipt_date
WHERE is_active AND voted AND identification_number IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY identification_number ORDER BY changed_at DESC, update_id DESC
) = 1

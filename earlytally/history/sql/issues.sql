-- Each record's first change that shows it as issued.
SELECT record_id, change_id, changed_at, election_name, identification_number
FROM ballot_changes
WHERE op != 'D' AND ballot_status = 'Issued'
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY changed_at, change_id) = 1

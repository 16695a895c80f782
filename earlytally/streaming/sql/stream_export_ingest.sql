SELECT file_name,
    count(*) FILTER (outcome = 'loaded') AS loaded,
    count(*) FILTER (outcome IN ('bad_fields', 'bad_date')) AS quarantined,
    count(*) FILTER (outcome IN ('header', 'blank')) AS skipped,
    max(ballot_receipt_date) AS last_receipt
FROM ballot_lines JOIN {load_ballot_export} USING (line_id)
GROUP BY file_name

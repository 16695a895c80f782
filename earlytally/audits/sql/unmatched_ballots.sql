SELECT identification_number, locality_name, count(DISTINCT state_file_id) AS candidates,
    if(candidates = 1, min(state_file_id), NULL) AS suggested_id
FROM (
    SELECT * FROM {active_records} ANTI JOIN voters ON state_file_id = identification_number
)
LEFT JOIN voters
    ON ltrim(trim(state_file_id, ' '), '0')
        = nullif(ltrim(trim(identification_number, ' '), '0'), '')
WHERE identification_number IS NOT NULL
GROUP BY identification_number, locality_name

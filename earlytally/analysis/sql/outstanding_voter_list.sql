WITH records AS (
    SELECT *,
        count(*) FILTER (voted AND NOT is_active) OVER (PARTITION BY identification_number)
            AS other_votes
    FROM {registered_records}
)
SELECT identification_number, ballot_status, file_county AS county_name,
    file_precinct AS precinct_name, party, other_votes,
    row_number() OVER (PARTITION BY file_county ORDER BY other_votes DESC, identification_number)
        AS list_no
FROM records
WHERE is_active AND outstanding AND state_file_id IS NOT NULL

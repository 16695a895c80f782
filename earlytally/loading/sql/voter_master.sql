SELECT * EXCLUDE (party), count(*) OVER (PARTITION BY state_file_id) AS source_rows, party
FROM {voter_parties}
WHERE state_file_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY state_file_id
    ORDER BY voter_file_id DESC NULLS LAST, county_name NULLS LAST, precinct_name NULLS LAST,
        likely_party NULLS LAST, dem_support NULLS LAST
) = 1

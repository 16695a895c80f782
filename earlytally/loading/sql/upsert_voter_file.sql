SELECT * EXCLUDE (source_rows, party), NULL::BIGINT AS last_update_id
FROM {voter_master} ANTI JOIN voter_updates USING (state_file_id)
UNION ALL
SELECT state_file_id, voter_file_id, county_name, precinct_name, likely_party,
    if(isnan(dem_support), NULL, dem_support), update_id
FROM voter_updates
WHERE state_file_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY state_file_id ORDER BY changed_at DESC, update_id DESC) = 1
    AND op != 'D'

WITH counted AS (
    SELECT 'ballots' AS table_name, count(*) AS total_rows,
        count(*) FILTER (regexp_full_match(identification_number, '[0-9]{9}') IS NOT TRUE)
            AS bad_id,
        count(*) FILTER (election_name IS NULL) AS no_election,
        count(*) FILTER (ballot_status IS NULL) AS no_status,
        count(*) FILTER ((ongoing IN ('True', 'False')) IS NOT TRUE) AS bad_ongoing,
        count(*) FILTER (
            ballot_status IN ('Marked', 'Pre-Processed', 'On Machine')
            AND ballot_receipt_date IS NULL
        ) AS undated_return,
        (SELECT count(*) FROM ballots ANTI JOIN localities USING (locality_name))
            AS unknown_locality,
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ballots)) AS repeated_row
    FROM ballots
    UNION ALL BY NAME
    SELECT 'voters' AS table_name, count(*) AS total_rows,
        count(*) FILTER (regexp_full_match(state_file_id, '[0-9]{9}') IS NOT TRUE) AS bad_id,
        count(state_file_id) - count(DISTINCT state_file_id) AS repeated_key,
        count(*) FILTER (coalesce(county_name, '') = '') AS no_county,
        count(*) FILTER (likely_party NOT IN ('sd', 'ld', 'sr', 'lr', 'nd', 'U', 'I')) AS bad_party,
        count(*) FILTER (isnan(dem_support) OR dem_support < 0 OR dem_support > 100) AS bad_score
    FROM voters
    UNION ALL BY NAME
    SELECT 'localities' AS table_name, count(*) AS total_rows,
        count(locality_name) - count(DISTINCT locality_name) AS repeated_key,
        count(*) FILTER (coalesce(county_name, '') = '') AS no_county
    FROM localities
)
SELECT table_name, rule_name, failed_rows, total_rows
FROM (
    UNPIVOT counted ON COLUMNS(* EXCLUDE (table_name, total_rows))
    INTO NAME rule_name VALUE failed_rows
)

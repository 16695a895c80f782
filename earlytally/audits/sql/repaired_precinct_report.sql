WITH repaired_ids AS (
    SELECT k.* EXCLUDE (channel, voted, outstanding, receipt_day)
        REPLACE (coalesce(suggested_id, k.identification_number) AS identification_number)
    FROM {active_records} AS k
    LEFT JOIN {unmatched_ballots} AS u ON u.identification_number = k.identification_number
),
repaired_ballots AS (
    SELECT * REPLACE (coalesce('#' || identification_number, '') AS identification_number)
    FROM (WITH ballots AS (SELECT * FROM repaired_ids) SELECT * FROM {resolved_ballots})
),
-- One voter row per ballot, which carries the ballot's repaired place.
repaired_voters AS (
    SELECT k.identification_number AS state_file_id, voter_file_id,
        coalesce(c.file_county, m.county_name) AS county_name,
        coalesce(c.file_precinct, m.precinct_name) AS precinct_name, likely_party, dem_support
    FROM repaired_ballots AS k
    LEFT JOIN {voter_master} AS m ON '#' || m.state_file_id = k.identification_number
    LEFT JOIN {precinct_crosswalk} AS c
        ON c.locality_name = k.locality_name AND c.precinct_name = k.precinct_name
        AND m.precinct_name IS NULL AND coalesce(m.county_name, c.file_county) = c.file_county
),
repaired_localities AS (
    SELECT locality_name, min(county_name) AS county_name FROM localities GROUP BY locality_name
    UNION ALL
    SELECT locality_name, county_name FROM {locality_name_suggestions}
)
SELECT * FROM (
    WITH ballots AS (SELECT * FROM repaired_ballots),
    voters AS (SELECT * FROM repaired_voters),
    localities AS (SELECT * FROM repaired_localities)
    SELECT * FROM {precinct_report}
)

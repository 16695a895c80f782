WITH slots AS (
    SELECT s.*, ongoing IS NOT DISTINCT FROM 'True' AS is_listed, county_name
    FROM {voter_states} AS s
    LEFT JOIN {resolved_ballots} USING (identification_number, election_name)
    LEFT JOIN {voter_master} ON state_file_id = s.identification_number
),
moves AS (
    SELECT *, lag(is_listed) OVER (PARTITION BY identification_number ORDER BY place) AS was_listed
    FROM slots
)
SELECT election_name, county_name, party,
    count(*) FILTER (was_listed AND is_listed) AS stayed,
    count(*) FILTER (NOT was_listed AND is_listed) AS joined,
    count(*) FILTER (was_listed AND NOT is_listed AND state != 'NoBallot') AS opted_out,
    count(*) FILTER (was_listed AND state = 'NoBallot') AS lapsed
FROM moves
WHERE was_listed IS NOT NULL AND (was_listed OR is_listed)
GROUP BY ALL

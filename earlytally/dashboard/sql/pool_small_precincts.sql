WITH precincts AS (SELECT * FROM {precinct_report}),
pools AS (
    SELECT CountyName, sum(COLUMNS(* EXCLUDE (CountyName, PrecinctName)))::BIGINT
    FROM precincts
    WHERE VotedCount + OutCount < 10
    GROUP BY CountyName
)
SELECT 'precinct' AS AreaLevel, * FROM precincts WHERE VotedCount + OutCount >= 10
UNION ALL
SELECT 'county_pool', CountyName, NULL, * EXCLUDE (CountyName)
FROM pools
WHERE VotedCount + OutCount >= 10
UNION ALL
SELECT 'state_pool', NULL, NULL, sum(COLUMNS(* EXCLUDE (CountyName)))::BIGINT
FROM pools
WHERE VotedCount + OutCount < 10
HAVING count(*) > 0

WITH counties AS (SELECT * FROM {county_report})
SELECT 'precincts' AS TableKind, CountyName AS TableCounty,
    row_number() OVER (PARTITION BY CountyName ORDER BY PrecinctName NULLS FIRST) AS RowNo,
    false AS IsTotal, PrecinctName AS RowName, * EXCLUDE (CountyName, PrecinctName)
FROM {precinct_report}
WHERE CountyName IS NOT NULL
UNION ALL
SELECT 'precincts', CountyName, 0, true, NULL, * EXCLUDE (CountyName) FROM counties
UNION ALL
SELECT 'counties', NULL, row_number() OVER (ORDER BY CountyName), false, * FROM counties
UNION ALL
SELECT 'counties', NULL, 0, true, NULL, coalesce(sum(COLUMNS(* EXCLUDE (CountyName))), 0)::BIGINT
FROM counties

WITH shown AS (SELECT * EXCLUDE (CountyName) FROM {precinct_report} WHERE CountyName = 'Brelamoor')
SELECT row_number() OVER (ORDER BY PrecinctName NULLS FIRST) AS RowNo, false AS IsTotal, *
FROM shown
UNION ALL
SELECT 0, true, NULL, coalesce(sum(COLUMNS(* EXCLUDE (PrecinctName))), 0)::BIGINT FROM shown

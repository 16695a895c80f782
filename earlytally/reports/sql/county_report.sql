SELECT CountyName, sum(COLUMNS(* EXCLUDE (CountyName, PrecinctName)))::BIGINT
FROM {precinct_report}
WHERE CountyName IS NOT NULL
GROUP BY CountyName
ORDER BY CountyName

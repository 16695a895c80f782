SELECT coalesce(sum(COLUMNS(* EXCLUDE (CountyName, PrecinctName))), 0)::BIGINT,
    count(DISTINCT CountyName) AS CountyCount, count(*) AS PrecinctCount
FROM {precinct_report}

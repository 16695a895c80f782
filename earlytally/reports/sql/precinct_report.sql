SELECT * EXCLUDE (ElectionName)
FROM {backfill_precinct_reports}
WHERE ElectionName = (SELECT election_name FROM {active_election} WHERE is_active)
ORDER BY CountyName NULLS FIRST, PrecinctName NULLS FIRST

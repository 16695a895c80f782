-- The fields of the five files, given `clock` (one row with `now`).
WITH records AS (
    SELECT 'precincts' AS document_name, to_json(r) AS record,
        row_number() OVER (ORDER BY CountyName NULLS FIRST, PrecinctName NULLS FIRST) AS record_no
    FROM {precinct_report} AS r
    UNION ALL
    SELECT 'counties', to_json(r), row_number() OVER (ORDER BY CountyName) FROM {county_report} AS r
    UNION ALL
    SELECT 'daily', to_json(r), row_number() OVER (ORDER BY ReturnDate) FROM {active_trend} AS r
    UNION ALL
    SELECT 'summary', to_json(r), 1 FROM {statewide_summary} AS r
    UNION ALL
    SELECT 'metadata', json_object(
        'last_updated', strftime(now, '%Y-%m-%d %H:%M'),
        'source', 'ballots',
        'election_day', '2026-04-21'
    ), 1
    FROM clock
),
fields AS (
    SELECT *, unnest(json_keys(record)) AS field_name,
        generate_subscripts(json_keys(record), 1) AS field_no
    FROM records
)
SELECT document_name, record_no, field_no, field_name, record ->> field_name AS field_value
FROM fields

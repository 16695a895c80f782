-- DuckDB measures distance in bytes, so each pair's characters are first renamed to ASCII ones.
WITH unknown AS (
    SELECT locality_name, count(*) AS record_count, lower(trim(locality_name, ' ')) AS typed
    FROM ballots ANTI JOIN localities USING (locality_name)
    WHERE locality_name IS NOT NULL
    GROUP BY locality_name
),
known AS (
    SELECT locality_name AS suggestion, min(county_name) AS county_name,
        lower(trim(locality_name, ' ')) AS listed
    FROM localities
    GROUP BY locality_name
),
pairs AS (
    SELECT *, array_to_string(list_distinct(string_split(typed || listed, '')), '') AS used,
        array_to_string([chr(code::INT) FOR code IN range(1, 128)], '') AS plain
    FROM unknown JOIN known ON abs(length(typed) - length(listed)) <= 2
),
nearest AS (
    SELECT locality_name, suggestion, county_name,
        levenshtein(translate(typed, used, plain), translate(listed, used, plain))::INT AS distance
    FROM pairs
    WHERE distance <= 2
    QUALIFY row_number() OVER (PARTITION BY locality_name ORDER BY distance, suggestion) = 1
)
SELECT locality_name, record_count, suggestion, distance, county_name
FROM unknown LEFT JOIN nearest USING (locality_name)

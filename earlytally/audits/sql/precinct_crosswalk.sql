SELECT * EXCLUDE (n), (sum(n) OVER spelling)::BIGINT AS record_count, n / record_count AS agreement
FROM (
    SELECT locality_name, precinct_name, file_county, file_precinct, count(*) AS n
    FROM {registered_records}
    GROUP BY ALL
)
WHERE COLUMNS(*) IS NOT NULL
WINDOW spelling AS (PARTITION BY locality_name, precinct_name)
QUALIFY row_number() OVER (spelling ORDER BY n DESC, file_county, file_precinct) = 1

WITH lookups AS (
    SELECT 'voters' AS table_name, state_file_id AS lookup_key, count(*) AS lookup_rows,
        count(DISTINCT v) > 1 AS conflicting
    FROM {voter_parties} AS v
    GROUP BY ALL
    UNION ALL
    SELECT 'localities', locality_name, count(*), count(DISTINCT l) > 1
    FROM localities AS l
    GROUP BY ALL
),
uses AS (
    SELECT unnest(['voters', 'localities']) AS table_name,
        unnest([identification_number, locality_name]) AS lookup_key, voted
    FROM {active_records}
)
SELECT table_name, lookup_key, lookup_rows, conflicting, count(*) AS kept_records,
    count(*) FILTER (voted) * (lookup_rows - 1) AS extra_voted
FROM lookups JOIN uses USING (table_name, lookup_key)
WHERE lookup_rows > 1
GROUP BY table_name, lookup_key, lookup_rows, conflicting

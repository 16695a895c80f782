WITH moves AS (
    SELECT *
    FROM (
        SELECT DISTINCT record_id, changed_at, change_id, election_name,
            op = 'D' AS is_delete, if(op = 'D', NULL, ballot_status) AS status
        FROM ballot_changes
    )
    WINDOW in_order AS (PARTITION BY record_id ORDER BY changed_at, change_id)
    QUALIFY is_delete IS DISTINCT FROM lag(is_delete) OVER in_order
        OR status IS DISTINCT FROM lag(status) OVER in_order
),
steps AS (
    SELECT election_name, is_delete, status AS from_status,
        lead(status) OVER in_order AS to_status,
        lead(is_delete) OVER in_order AS removed,
        epoch(lead(changed_at) OVER in_order - changed_at) / 3600 AS hours
    FROM moves
    WINDOW in_order AS (PARTITION BY record_id ORDER BY changed_at, change_id)
)
SELECT election_name, from_status, to_status, removed, count(*) AS moves, avg(hours) AS mean_hours
FROM steps
WHERE NOT is_delete AND removed IS NOT NULL
GROUP BY ALL

-- The daily trend of the active election, given `clock` (one row with `now`).
WITH starts AS (
    SELECT election_name, DATE '2026-03-06' AS start_date FROM {active_election} WHERE is_active
)
SELECT * EXCLUDE (ElectionName)
FROM {daily_trends}
WHERE ElectionName IN (SELECT election_name FROM starts)

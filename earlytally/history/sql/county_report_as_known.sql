WITH log AS (SELECT * FROM ballot_changes)
SELECT 'known' AS Basis, * FROM (
    WITH ballot_changes AS (SELECT * FROM log WHERE arrived_at <= TIMESTAMP '2026-03-30 07:00:00'),
    ballots AS (SELECT * EXCLUDE (record_id, change_id) FROM {merge_ballot_changes})
    SELECT * FROM {county_report}
)
UNION ALL
SELECT 'actual', * FROM (
    WITH ballot_changes AS (SELECT * FROM log WHERE changed_at <= TIMESTAMP '2026-03-30 07:00:00'),
    ballots AS (SELECT * EXCLUDE (record_id, change_id) FROM {merge_ballot_changes})
    SELECT * FROM {county_report}
)

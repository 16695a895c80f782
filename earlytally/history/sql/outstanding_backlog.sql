-- One copy of the list per day. Tagging the election keeps the copies apart.
WITH ballots AS (
    SELECT * REPLACE (as_of_day || ':' || election_name AS election_name), election_name AS election
    FROM (SELECT *, DATE '2026-03-06' + unnest(range(50))::INT AS as_of_day FROM ballot_changes)
    WHERE changed_at::DATE <= as_of_day
    QUALIFY op != 'D' AND row_number() OVER (
        PARTITION BY as_of_day, record_id ORDER BY changed_at DESC, change_id DESC
    ) = 1
)
SELECT as_of_day, election AS election_name, locality_name, count(*) AS kept_records,
    count(*) FILTER (outstanding) AS outstanding, count(*) FILTER (voted) AS voted
FROM {kept_records}
GROUP BY as_of_day, election, locality_name

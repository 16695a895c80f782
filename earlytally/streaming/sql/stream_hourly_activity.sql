SELECT locality_name, date_trunc('hour', changed_at) AS hour_start,
    count(*) FILTER (op = 'I') AS inserts,
    count(*) FILTER (op NOT IN ('I', 'D')) AS updates,
    count(*) FILTER (op = 'D') AS deletes,
    count(*) FILTER (arrived_at > changed_at + INTERVAL 24 HOURS) AS late
FROM (SELECT DISTINCT * FROM ballot_changes)
GROUP BY ALL

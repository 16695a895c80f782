WITH clock AS (SELECT TIMESTAMP '2026-04-25 07:00:00' AS now),
starts AS (SELECT election_name, start_date FROM elections)
SELECT * FROM {daily_trends}

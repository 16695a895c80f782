WITH clock AS (SELECT TIMESTAMP '2026-04-25 07:00:00' AS now)
SELECT * FROM {published_fields}

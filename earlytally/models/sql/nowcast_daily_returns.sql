WITH known AS (SELECT * FROM ballot_changes WHERE arrived_at < DATE '2026-04-25'),
standing AS (
    WITH ballot_changes AS (SELECT * FROM known),
    ballots AS (SELECT * EXCLUDE (record_id, change_id) FROM {merge_ballot_changes})
    SELECT * FROM {kept_records}
    WHERE voted AND receipt_day BETWEEN DATE '2026-03-06' AND DATE '2026-04-24'
),
records AS (
    SELECT s.election_name, receipt_day, min(arrived_at)::DATE - receipt_day AS delay,
        DATE '2026-04-24' - receipt_day AS age
    FROM standing AS s
    JOIN known AS c ON c.election_name = s.election_name
        AND c.identification_number IS NOT DISTINCT FROM s.identification_number
        AND c.ballot_receipt_date::DATE = receipt_day
    WHERE op != 'D' AND c.ballot_status IN ('Marked', 'Pre-Processed', 'On Machine')
    GROUP BY s.election_name, s.identification_number, receipt_day
),
steps AS (
    SELECT election_name, step,
        count(*) FILTER (delay < step) / nullif(count(*) FILTER (delay <= step), 0) AS known_before
    FROM (SELECT *, unnest(range(1, age + 1)) AS step FROM records)
    GROUP BY election_name, step
),
days AS (
    SELECT election_name, receipt_day, reported, coalesce(product(known_before), 1) AS completeness
    FROM (
        SELECT d.*, known_before
        FROM (
            SELECT election_name, receipt_day, age, count(*) AS reported FROM records GROUP BY ALL
        ) AS d
        LEFT JOIN steps AS s ON s.election_name = d.election_name AND s.step > d.age
    )
    GROUP BY election_name, receipt_day, reported
)
SELECT *, reported / nullif(completeness, 0) AS expected FROM days

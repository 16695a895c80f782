WITH votes AS (
    SELECT locality_name, receipt_day AS day
    FROM {active_records}
    WHERE voted AND locality_name IS NOT NULL
        AND receipt_day BETWEEN DATE '2026-03-06' AND DATE '2026-04-24'
),
days AS (
    SELECT d.locality_name, d.day, count(votes.day) AS n
    FROM (
        SELECT locality_name, DATE '2026-03-06' + unnest(range(50))::INT AS day
        FROM (SELECT DISTINCT locality_name FROM votes)
    ) AS d
    LEFT JOIN votes ON votes.locality_name = d.locality_name AND votes.day = d.day
    GROUP BY ALL
),
runs AS (
    SELECT *, sum(n) OVER in_order AS run, lead(n) OVER in_order AS next_n,
        sum(n) OVER (PARTITION BY day) * sum(n) OVER (PARTITION BY locality_name) / sum(n) OVER ()
            AS expected
    FROM days
    WINDOW in_order AS (PARTITION BY locality_name ORDER BY day)
)
SELECT locality_name, min(day) AS gap_start, max(day) AS gap_end, count(*) AS gap_days,
    sum(expected) AS expected, last(next_n ORDER BY day) AS next_day_returned
FROM runs
WHERE n = 0
GROUP BY locality_name, run
HAVING count(*) >= 3

WITH cells AS (
    SELECT *, unnest(range(47))::INT AS days_out
    FROM (SELECT *, unnest(['Dem', 'Rep', 'Unknown']) AS party FROM {calendar})
),
counted AS (
    SELECT c.election_name, c.party, c.days_out, count(r.receipt_day) AS returned, c.place
    FROM cells AS c
    LEFT JOIN (SELECT * FROM {registered_records} WHERE voted) AS r
        ON r.election_name = c.election_name AND r.party = c.party
        AND r.receipt_day <= c.election_day - c.days_out
    GROUP BY ALL
)
SELECT * EXCLUDE (place),
    lag(returned) OVER (PARTITION BY party, days_out ORDER BY place) AS previous_returned,
    returned / nullif(previous_returned, 0) AS pace
FROM counted

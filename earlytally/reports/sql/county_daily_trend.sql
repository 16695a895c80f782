WITH votes AS (
    SELECT county_name, party, greatest(ballot_receipt_date::DATE, DATE '2026-03-06') AS return_day
    FROM {classified_ballots}
    WHERE voted AND county_name IS NOT NULL AND ballot_receipt_date < DATE '2026-04-25'
),
every_day AS (
    SELECT county_name, DATE '2026-03-06' + unnest(range(50))::INT AS return_day
    FROM (SELECT DISTINCT county_name FROM votes)
),
days AS (
    SELECT county_name, return_day, count(party) AS returned,
        count(*) FILTER (party = 'Dem') AS dem_returned,
        count(*) FILTER (party = 'Rep') AS rep_returned
    FROM every_day LEFT JOIN votes USING (county_name, return_day)
    GROUP BY ALL
)
SELECT *,
    (sum(returned) OVER county)::BIGINT AS cum_returned,
    avg(returned) OVER (county ROWS 6 PRECEDING) AS avg_7_days
FROM days
WINDOW county AS (PARTITION BY county_name ORDER BY return_day)

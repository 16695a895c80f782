-- The state of every id with a kept record in some calendar election, in each of them.
WITH records AS (
    SELECT *
    FROM {registered_records} SEMI JOIN elections USING (election_name)
    WHERE identification_number IS NOT NULL
),
slots AS (
    SELECT *, unnest((SELECT list(election_name) FROM elections)) AS election_name
    FROM (SELECT DISTINCT identification_number, party FROM records)
)
SELECT identification_number, slots.party, election_name, place,
    CASE WHEN voted THEN channel WHEN NOT voted THEN 'NotVoted' ELSE 'NoBallot' END AS state,
    voted IS TRUE AS has_voted
FROM slots
JOIN {calendar} USING (election_name)
LEFT JOIN records USING (identification_number, election_name)

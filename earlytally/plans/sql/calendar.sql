-- The elections, numbered from 1.
SELECT *, row_number() OVER (ORDER BY election_day, election_name) AS place FROM elections

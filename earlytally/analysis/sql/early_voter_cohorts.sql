WITH states AS (SELECT * FROM {voter_states}),
firsts AS (
    SELECT identification_number, min(place) AS first_place, arg_min(election_name, place) AS cohort
    FROM states
    WHERE has_voted
    GROUP BY ALL
)
SELECT cohort, party, election_name, count(*) AS cohort_size,
    count(*) FILTER (has_voted) AS voted, voted / cohort_size AS retention
FROM states JOIN firsts USING (identification_number)
WHERE place >= first_place
GROUP BY cohort, party, election_name

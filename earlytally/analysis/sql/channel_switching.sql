WITH moves AS (
    SELECT election_name, party, state AS to_state,
        lag(state) OVER (PARTITION BY identification_number ORDER BY place) AS from_state
    FROM {voter_states}
)
SELECT election_name, party, from_state, to_state, count(*) AS voter_count,
    count(*) / sum(count(*)) OVER (PARTITION BY election_name, party, from_state) AS from_share
FROM moves
WHERE from_state IS NOT NULL AND (from_state != 'NoBallot' OR to_state != 'NoBallot')
GROUP BY election_name, party, from_state, to_state

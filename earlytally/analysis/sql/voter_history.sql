SELECT identification_number, history, votes,
    list_max([length(run) FOR run IN regexp_split_to_array(history, '[N-]')]) AS longest_streak,
    last_voted
FROM (
    SELECT identification_number,
        string_agg(
            CASE state
                WHEN 'Mail' THEN 'M' WHEN 'InPerson' THEN 'P' WHEN 'NotVoted' THEN 'N' ELSE '-'
            END, '' ORDER BY place
        ) AS history,
        count(*) FILTER (has_voted) AS votes,
        arg_max(election_name, place) FILTER (has_voted) AS last_voted
    FROM {voter_states}
    GROUP BY ALL
)

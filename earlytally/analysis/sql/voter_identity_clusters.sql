WITH RECURSIVE reached (state_file_id, other_id) AS (
    SELECT DISTINCT state_file_id, state_file_id FROM voters WHERE state_file_id IS NOT NULL
    UNION
    SELECT r.state_file_id, b.state_file_id
    FROM reached AS r
    JOIN voters AS a ON a.state_file_id = r.other_id
    JOIN voters AS b ON b.voter_file_id = a.voter_file_id
    WHERE b.state_file_id IS NOT NULL
)
SELECT state_file_id, min(other_id) AS person_id, count(*) AS id_count FROM reached GROUP BY ALL

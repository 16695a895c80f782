WITH updated AS (SELECT * FROM {upsert_voter_file}),
new_file AS (WITH voters AS (SELECT * FROM updated) SELECT * FROM {voter_parties})
SELECT file_county AS old_county, r.party AS old_party,
    n.county_name AS new_county, coalesce(n.party, 'Unknown') AS new_party,
    count(*) FILTER (r.voted) AS voted, count(*) FILTER (r.outstanding) AS outstanding
FROM {registered_records} AS r
LEFT JOIN new_file AS n ON n.state_file_id = identification_number
WHERE is_active AND (r.voted OR r.outstanding)
    AND (old_county IS DISTINCT FROM new_county OR old_party != new_party)
GROUP BY ALL

WITH flows AS (
    SELECT ballot_county, file_county, count(*) AS voter_count, count(*) FILTER (voted) AS voted
    FROM {registered_records}
    JOIN (SELECT locality_name, min(county_name) AS ballot_county FROM localities GROUP BY ALL)
        USING (locality_name)
    WHERE is_active AND ballot_county != file_county
    GROUP BY ballot_county, file_county
)
SELECT f.*, f.voter_count - coalesce(back.voter_count, 0) AS net_voters
FROM flows AS f
LEFT JOIN flows AS back ON back.ballot_county = f.file_county AND back.file_county = f.ballot_county

WITH classed AS (
    SELECT coalesce(v.county_name, l.county_name) AS CountyName, k.voted, v.dem_support,
        coalesce(v.party, 'Unknown') AS party, v.likely_party IN ('nd', 'U', 'I') AS by_score,
        unnest(range(30, 71, 5))::INT AS Cutoff
    FROM {active_records} AS k
    LEFT JOIN {voter_parties} AS v ON v.state_file_id = k.identification_number
    LEFT JOIN localities AS l ON l.locality_name = k.locality_name
),
reclassed AS (
    SELECT *,
        if(by_score AND party != 'Unknown', if(dem_support >= Cutoff, 'Dem', 'Rep'), party) AS side
    FROM classed
)
SELECT CountyName, Cutoff,
    count(*) FILTER (voted AND side = 'Dem') AS DemVotedCount,
    count(*) FILTER (voted AND side = 'Rep') AS RepVotedCount,
    count(*) FILTER (voted AND side = 'Unknown') AS UnknownVotedCount,
    DemVotedCount - RepVotedCount AS Margin
FROM reclassed
WHERE CountyName IS NOT NULL
GROUP BY CountyName, Cutoff

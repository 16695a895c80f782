SELECT *, rank() OVER (PARTITION BY county_name ORDER BY turnout DESC) AS county_rank
FROM (
    SELECT county_name, precinct_name, count(*) AS registered,
        count(*) FILTER (NOT has_ballot) AS no_ballot,
        count(*) FILTER (voted) AS voted,
        count(*) FILTER (outstanding) AS outstanding,
        count(*) FILTER (voted) / count(*) AS turnout
    FROM {electorate}
    GROUP BY county_name, precinct_name
)

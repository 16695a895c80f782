WITH votes AS (
    SELECT place, file_county, file_precinct
    FROM {registered_records} JOIN {calendar} USING (election_name)
    WHERE voted AND file_county IS NOT NULL AND file_precinct IS NOT NULL
),
cells AS (
    SELECT election_name, file_county AS county_name, file_precinct AS precinct_name,
        count(*) FILTER (v.place = c.place) AS voted,
        count(*) FILTER (v.place < c.place) AS past_voted
    FROM {calendar} AS c JOIN votes AS v ON v.place <= c.place
    WHERE c.place > 1
    GROUP BY ALL
),
counties AS (
    SELECT election_name, county_name, sum(voted) AS total, sum(past_voted) AS past
    FROM cells
    GROUP BY ALL
)
SELECT cells.*, total * past_voted / nullif(past, 0) AS expected,
    (voted * past - total * past_voted)
        / sqrt(nullif(total * past_voted * (past - past_voted), 0)) AS z_score
FROM cells JOIN counties USING (election_name, county_name)

SELECT county_name, band, count(*) AS registered,
    count(*) FILTER (voted) AS voted,
    count(*) FILTER (outstanding) AS outstanding,
    if(band = -1, NULL, coalesce(sum(dem_support) FILTER (voted), 0) / 100) AS expected_dem
FROM (
    SELECT *,
        if(dem_support BETWEEN 0 AND 100, least(floor(dem_support / 10) * 10, 90), -1)::INT AS band
    FROM {electorate}
)
GROUP BY county_name, band

-- Every row of the voter file with its party class, and NaN scores as null.
SELECT *,
    CASE
        WHEN likely_party IN ('sd', 'ld') THEN 'Dem'
        WHEN likely_party IN ('sr', 'lr') THEN 'Rep'
        WHEN likely_party IN ('nd', 'U', 'I') AND dem_support IS NOT NULL
            THEN if(dem_support >= 50, 'Dem', 'Rep')
        ELSE 'Unknown'
    END AS party
FROM (SELECT * REPLACE (if(isnan(dem_support), NULL, dem_support) AS dem_support) FROM voters)

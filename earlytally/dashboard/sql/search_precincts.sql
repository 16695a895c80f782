WITH searches (CountyName, SearchText) AS (
    VALUES ('Brelamoor', 'school'), ('Quenowick', 'CAFÉ'), ('O''Tarvley', ''), ('Brelamoor', '1_1')
),
shown AS (
    SELECT *
    FROM searches JOIN {precinct_report} USING (CountyName)
    WHERE SearchText = '' OR contains(lower(PrecinctName), lower(SearchText))
)
SELECT CountyName, SearchText,
    row_number() OVER (PARTITION BY CountyName, SearchText ORDER BY PrecinctName NULLS FIRST)
        AS RowNo,
    false AS IsTotal, * EXCLUDE (CountyName, SearchText)
FROM shown
UNION ALL
SELECT CountyName, SearchText, 0, true, NULL,
    coalesce(sum(COLUMNS(* EXCLUDE (CountyName, SearchText, PrecinctName))), 0)::BIGINT
FROM searches LEFT JOIN shown USING (CountyName, SearchText)
GROUP BY CountyName, SearchText

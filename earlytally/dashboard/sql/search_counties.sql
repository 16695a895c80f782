WITH searches AS (SELECT unnest(['OR', 'PEÑA', '(city', '%', '']) AS SearchText),
shown AS (
    SELECT * FROM searches JOIN {county_report} ON contains(lower(CountyName), lower(SearchText))
)
SELECT SearchText, row_number() OVER (PARTITION BY SearchText ORDER BY CountyName) AS RowNo,
    false AS IsTotal, * EXCLUDE (SearchText)
FROM shown
UNION ALL
SELECT SearchText, 0, true, NULL,
    coalesce(sum(COLUMNS(* EXCLUDE (SearchText, CountyName))), 0)::BIGINT
FROM searches LEFT JOIN shown USING (SearchText)
GROUP BY SearchText

SELECT CountyName,
    row_number() OVER (PARTITION BY CountyName ORDER BY p.OutCount DESC, PrecinctName) AS RowNo,
    PrecinctName, p.OutCount, p.OutCount / c.OutCount AS CountyShare
FROM {precinct_report} AS p
JOIN {county_report} AS c USING (CountyName)
WHERE PrecinctName IS NOT NULL AND p.OutCount > 0
QUALIFY RowNo <= 5

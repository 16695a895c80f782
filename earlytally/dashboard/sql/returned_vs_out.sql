SELECT AreaLevel, CountyName,
    unnest(['Dem', 'Rep', 'Unknown']) AS Party,
    unnest([DemVotedCount, RepVotedCount, UnknownVotedCount]) AS Returned,
    unnest([DemOutCount, RepOutCount, UnknownOutCount]) AS StillOut
FROM (
    SELECT 'county' AS AreaLevel, * FROM {county_report}
    UNION ALL BY NAME
    SELECT 'state' AS AreaLevel, * FROM {statewide_summary}
)

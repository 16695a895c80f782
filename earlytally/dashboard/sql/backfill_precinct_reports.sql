SELECT election_name AS ElectionName, county_name AS CountyName, precinct_name AS PrecinctName,
    count(voter_file_id) AS TotalMatchedVoters,
    count(*) FILTER (voted AND party = 'Dem') AS DemVotedCount,
    count(*) FILTER (voted AND party = 'Rep') AS RepVotedCount,
    count(*) FILTER (voted AND party = 'Unknown') AS UnknownVotedCount,
    count(*) FILTER (channel = 'InPerson') AS InPersonCount,
    count(*) FILTER (channel = 'Mail') AS MailCount,
    count(*) FILTER (channel = 'InPerson' AND party = 'Dem') AS InPersonDem,
    count(*) FILTER (channel = 'InPerson' AND party = 'Rep') AS InPersonRep,
    count(*) FILTER (channel = 'Mail' AND party = 'Dem') AS MailDem,
    count(*) FILTER (channel = 'Mail' AND party = 'Rep') AS MailRep,
    count(*) FILTER (outstanding AND party = 'Dem') AS DemOutCount,
    count(*) FILTER (outstanding AND party = 'Rep') AS RepOutCount,
    count(*) FILTER (outstanding AND party = 'Unknown') AS UnknownOutCount,
    DemVotedCount + RepVotedCount + UnknownVotedCount AS VotedCount,
    DemOutCount + RepOutCount + UnknownOutCount AS OutCount
FROM {classified_records}
GROUP BY election_name, county_name, precinct_name

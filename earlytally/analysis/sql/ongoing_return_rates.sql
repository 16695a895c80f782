SELECT election_name, file_county AS county_name, party, count(*) AS listed,
    count(*) FILTER (voted) AS voted,
    count(ballot_receipt_date) FILTER (NOT voted) AS uncounted,
    count(*) FILTER (outstanding) AS outstanding,
    count(*) FILTER (voted) / count(*) AS return_rate
FROM {registered_records}
WHERE ongoing = 'True'
GROUP BY election_name, file_county, party

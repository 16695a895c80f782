-- The daily trend of each election, given `starts` (their first days) and `clock` (`now`).
WITH days AS (
    SELECT k.election_name AS ElectionName, greatest(receipt_day, start_date) AS day,
        count(*) AS TotalReturned,
        count(*) FILTER (channel = 'InPerson') AS InPersonTotal,
        count(*) FILTER (channel = 'InPerson' AND party = 'Dem') AS InPersonDem,
        count(*) FILTER (channel = 'InPerson' AND party = 'Rep') AS InPersonRep,
        InPersonTotal - InPersonDem - InPersonRep AS InPersonUnknown,
        count(*) FILTER (channel = 'Mail') AS MailTotal,
        count(*) FILTER (channel = 'Mail' AND party = 'Dem') AS MailDem,
        count(*) FILTER (channel = 'Mail' AND party = 'Rep') AS MailRep,
        MailTotal - MailDem - MailRep AS MailUnknown
    FROM {kept_records} AS k
    LEFT JOIN {voter_parties} ON state_file_id = identification_number
    LEFT JOIN starts ON starts.election_name = k.election_name
    WHERE voted AND receipt_day < (SELECT now::DATE FROM clock)
    GROUP BY 1, 2
)
SELECT ElectionName, day::VARCHAR AS ReturnDate, dayname(day) AS DayOfWeek,
    * EXCLUDE (ElectionName, day),
    (sum(COLUMNS('^.*Total.*$')) OVER so_far)::BIGINT AS 'Cum\0',
    (sum(COLUMNS('^.*(?:Dem|Rep|Unknown)$')) OVER so_far)::BIGINT AS 'Cum\0'
FROM days
WINDOW so_far AS (PARTITION BY ElectionName ORDER BY day)

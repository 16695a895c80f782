WITH votes AS (
    SELECT county_name, party, channel,
        date_trunc('week', greatest(ballot_receipt_date::DATE, DATE '2026-03-06'))::DATE
            AS week_start
    FROM {classified_ballots}
    WHERE voted
)
SELECT
    coalesce(nullif(concat(
        if(grouping(county_name) = 0, 'c', ''), if(grouping(party) = 0, 'p', ''),
        if(grouping(channel) = 0, 'h', ''), if(grouping(week_start) = 0, 'w', '')
    ), ''), 'total') AS grain,
    county_name, party, channel, week_start, count(*) AS voted
FROM votes
GROUP BY CUBE (county_name, party, channel, week_start)

WITH classified AS (SELECT * FROM {classified_ballots}),
matched AS (
    SELECT receipt_day
    FROM {active_records} LEFT JOIN voters ON state_file_id = identification_number
    WHERE voted
)
SELECT VotedCount AS state_voted,
    (SELECT coalesce(sum(c.VotedCount), 0)::BIGINT FROM {county_report} AS c) AS county_voted,
    (SELECT count(*) FROM classified WHERE voted AND county_name IS NULL) AS no_county_voted,
    InPersonCount + MailCount AS channel_total,
    (SELECT count(channel) FROM classified WHERE ballot_receipt_date IS NULL) AS undated_channel,
    (SELECT coalesce(sum(TotalReturned), 0)::BIGINT FROM {daily_report}) AS daily_voted,
    (SELECT count(*) FROM matched WHERE receipt_day >= DATE '2026-04-25') AS held_back,
    (SELECT count(*) FROM classified WHERE voted) - (SELECT count(*) FROM matched)
        AS crosswalk_extra
FROM {statewide_summary}

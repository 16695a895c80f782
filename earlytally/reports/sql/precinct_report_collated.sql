-- Folds all text, then gives the words that have a meaning their exact spelling back.
WITH words AS (
    SELECT unnest([
        'Marked', 'Pre-Processed', 'On Machine', 'Unmarked', 'Deleted', 'Not Issued', 'U', 'I'
    ]) AS word
),
folded_ballots AS (
    SELECT lower(rtrim(COLUMNS(* EXCLUDE (ballot_receipt_date)), ' ')), ballot_receipt_date
    FROM ballots
),
folded_voters AS (
    SELECT lower(rtrim(COLUMNS(* EXCLUDE (voter_file_id, dem_support)), ' ')),
        voter_file_id, dem_support
    FROM voters
),
folded_localities AS (SELECT lower(rtrim(COLUMNS(*), ' ')) FROM localities),
kept AS (
    WITH ballots AS (
        SELECT b.* REPLACE (coalesce(word, ballot_status) AS ballot_status)
        FROM folded_ballots AS b LEFT JOIN words ON lower(word) = ballot_status
    )
    SELECT * EXCLUDE (channel, voted, outstanding, receipt_day) FROM {active_records}
)
SELECT * FROM (
    WITH ballots AS (SELECT * REPLACE (if(ongoing = 'true', 'True', ongoing) AS ongoing) FROM kept),
    voters AS (
        SELECT v.* REPLACE (coalesce(word, likely_party) AS likely_party)
        FROM folded_voters AS v LEFT JOIN words ON lower(word) = likely_party
    ),
    localities AS (SELECT * FROM folded_localities)
    SELECT * FROM {precinct_report}
)

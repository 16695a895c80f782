WITH waits AS (
    SELECT i.election_name, i.changed_at AS issued_at, (
        SELECT min(c.changed_at)
        FROM ballot_changes AS c
        WHERE c.record_id = i.record_id AND c.op != 'D' AND c.ballot_receipt_date IS NOT NULL
            AND (c.changed_at, c.change_id) > (i.changed_at, i.change_id)
    ) AS returned_at
    FROM {issues} AS i
),
days AS (
    SELECT election_name,
        (coalesce(returned_at, (SELECT max(changed_at) FROM ballot_changes))::DATE
            - issued_at::DATE)::INT AS days_since_issue,
        count(returned_at) AS returned, count(*) - count(returned_at) AS censored
    FROM waits
    GROUP BY 1, 2
)
SELECT election_name, days_since_issue, at_risk, returned, censored,
    product(1 - returned / at_risk) OVER (PARTITION BY election_name ORDER BY days_since_issue)
        AS still_out
FROM (
    SELECT *, (sum(returned + censored) OVER (
        PARTITION BY election_name ORDER BY days_since_issue DESC
    ))::BIGINT AS at_risk
    FROM days
)

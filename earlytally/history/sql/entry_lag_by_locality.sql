WITH entries AS (
    SELECT locality_name, (changed_at::DATE - ballot_receipt_date::DATE)::INT AS days
    FROM ballot_changes
    WHERE op != 'D' AND ballot_receipt_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY changed_at, change_id) = 1
)
SELECT locality_name, record_count, postdated,
    lags[(len(lags) + 1) // 2] AS median_days, lags[(95 * len(lags) + 99) // 100] AS p95_days
FROM (
    SELECT locality_name, count(*) AS record_count, count(*) FILTER (days < 0) AS postdated,
        list(days ORDER BY days) FILTER (days >= 0) AS lags
    FROM entries
    GROUP BY ALL
)

WITH bare AS (
    SELECT line_id, regexp_replace(regexp_replace(line_text, '^\x{FEFF}', ''), '\r$', '') AS text
    FROM ballot_lines
),
split AS (
    SELECT *,
        regexp_full_match(text || ',', '(("([^"]|"")*"|[^",][^,]*|),){7}') AS well_formed,
        [
            nullif(if(f[1] = '"', replace(f[2:-2], '""', '"'), f), '')
            FOR f IN regexp_extract_all(text || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1)
        ] AS cells
    FROM bare
),
classified AS (
    SELECT line_id, cells,
        CASE
            WHEN regexp_full_match(cells[4], '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
                AND cells[4] NOT LIKE '0000%'
            THEN try_cast(cells[4] AS TIMESTAMP)
        END AS received,
        CASE
            WHEN text = '' THEN 'blank'
            WHEN starts_with(text, 'IDENTIFICATION_NUMBER') THEN 'header'
            WHEN NOT well_formed THEN 'bad_fields'
            WHEN cells[4] IS NOT NULL AND received IS NULL THEN 'bad_date'
            ELSE 'loaded'
        END AS outcome
    FROM split
)
SELECT line_id, outcome, cells[1] AS identification_number, cells[2] AS election_name,
    cells[3] AS ballot_status, received AS ballot_receipt_date,
    CASE
        WHEN lower(cells[5]) IN ('true', '1') THEN 'True'
        WHEN lower(cells[5]) IN ('false', '0') THEN 'False'
        ELSE cells[5]
    END AS ongoing,
    cells[6] AS locality_name, cells[7] AS precinct_name
FROM classified
WHERE outcome = 'loaded'
UNION ALL BY NAME
SELECT line_id, outcome FROM classified WHERE outcome != 'loaded'

SELECT identification_number, locality_name, channel,
    sha256('audit-1:' || identification_number) AS ticket,
    row_number() OVER (stratum ORDER BY ticket) AS draw_no,
    count(*) OVER stratum / least(count(*) OVER stratum, 10) AS weight
FROM {active_records}
WHERE voted AND identification_number IS NOT NULL
WINDOW stratum AS (PARTITION BY locality_name, channel)
QUALIFY draw_no <= 10

SELECT record_id, change_id, * EXCLUDE (record_id, change_id, op, changed_at, arrived_at)
FROM ballot_changes
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY changed_at DESC, change_id DESC) = 1
    AND op != 'D'

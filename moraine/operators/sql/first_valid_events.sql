-- The first valid event of each key.
FROM {{ checked_events }}
WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY entity, record_key ORDER BY arrival_id) = 1

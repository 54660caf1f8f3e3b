SELECT arrival_id, entity, version, producer, file_name, added, dropped,
    list_has_any(dropped_names, declared) AS drops_declared
FROM {{ versioned_events }}
WHERE status = 'DRIFT'

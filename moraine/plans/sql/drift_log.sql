SELECT arrival_id, entity, version, landed_at AS detected_at, added, dropped,
    concat_ws(' | ', 'added: ' || nullif(added, ''), 'dropped: ' || nullif(dropped, '')) AS message
FROM {{ versioned_events }}
WHERE status = 'DRIFT'

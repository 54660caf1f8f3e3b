SELECT arrival_id, entity, schema_hash, version, status FROM {{ versioned_events }}

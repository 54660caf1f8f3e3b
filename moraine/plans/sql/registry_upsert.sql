WITH changed AS (
    SELECT entity, schema_hash, field_names, version AS version_no, landed_at AS saved_at, true AS is_changed
    FROM {{ versioned_events }}
    WHERE is_change
    QUALIFY arrival_id = max(arrival_id) OVER (PARTITION BY entity)
)
FROM changed UNION ALL SELECT *, false FROM schema_registry ANTI JOIN changed USING (entity)

WITH registry AS (FROM schema_registry)
SELECT table_schema || '.' || listed.table_name AS node, list_position(['bronze', 'silver', 'gold'], table_schema)
    AS level,
    column_count, coalesce(status, 'OK') AS status,
    (SELECT coalesce(max(saved_at), make_timestamp(epoch_us(now()))) FROM registry) AS last_change
FROM {{ catalog_inventory }} AS listed
LEFT JOIN {{ drift_reach }} AS reached ON reached.table_name = table_schema || '.' || listed.table_name
UNION ALL
SELECT DISTINCT 'history_' || entity, 0, NULL::BIGINT, 'OK', NULL::TIMESTAMP FROM {{ declared_fields }}

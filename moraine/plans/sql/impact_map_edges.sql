WITH registry AS (FROM schema_registry)
SELECT source, target, 'view' AS kind, source IN (SELECT table_name FROM {{ drift_reach }}) AS is_hot
FROM {{ lineage_edges }}
UNION ALL
SELECT DISTINCT 'history_' || entity, 'bronze.' || entity, 'load', coalesce(version_no > 1, false)
FROM {{ declared_fields }} LEFT JOIN registry USING (entity)

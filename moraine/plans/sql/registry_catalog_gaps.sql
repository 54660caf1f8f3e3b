WITH listed AS (
    SELECT table_name AS entity, column_name AS field, data_type FROM catalog_columns WHERE table_schema = 'bronze'
), declared AS (
    FROM listed WHERE field NOT IN ('_rescued_data', '_ingested_at', '_schema_version')
), compared AS (
    FROM schema_registry SEMI JOIN listed USING (entity) WHERE schema_hash IS NOT NULL
)
SELECT entity, field, 'missing' AS gap, data_type, version_no
FROM declared JOIN compared USING (entity) WHERE NOT list_contains(field_names, field)
UNION ALL
SELECT entity, field, 'undeclared', NULL, version_no
FROM (SELECT *, unnest(list_distinct(field_names)) AS field FROM compared) ANTI JOIN declared USING (entity, field)

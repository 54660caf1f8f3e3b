SELECT entity, field, arrival_id, landed_at, producer, json_type
FROM {{ event_values }}
ANTI JOIN (SELECT entity, unnest(field_names) AS field FROM schema_registry) USING (entity, field)
WHERE NOT is_declared
QUALIFY arrival_id = min(arrival_id) OVER (PARTITION BY entity, field)

SELECT table_name, coalesce(earlier.status, 'OK') AS status_before, later.status AS status_after, later.hops,
    status_before != status_after AS is_changed
FROM (WITH registry AS {{ registry_upsert }} FROM {{ drift_reach }}) AS later
LEFT JOIN (WITH registry AS (FROM schema_registry) FROM {{ drift_reach }}) AS earlier USING (table_name)

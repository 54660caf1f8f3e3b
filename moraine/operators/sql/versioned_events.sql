-- Each event with its version, continuing from the stored registry, and the names it gained and lost.
WITH linked AS (
    SELECT events.*, stored.version_no,
        coalesce(lag(events.schema_hash) OVER arrivals, stored.schema_hash) AS previous_hash,
        coalesce(lag(events.field_names) OVER arrivals, list_sort(list_distinct(stored.field_names)), []) AS previous
    FROM {{ parsed_events }} AS events LEFT JOIN schema_registry AS stored USING (entity)
    WINDOW arrivals AS (PARTITION BY entity ORDER BY arrival_id)
)
SELECT *, schema_hash IS DISTINCT FROM previous_hash AS is_change,
    greatest(coalesce(version_no, 0) + sum(is_change::INT) OVER (PARTITION BY entity ORDER BY arrival_id), 1)::INT
        AS version,
    if(schema_hash != previous_hash, 'DRIFT', 'OK') AS status,
    [name FOR name IN previous IF NOT list_contains(field_names, name)] AS dropped_names,
    coalesce(array_to_string([name FOR name IN field_names IF NOT list_contains(previous, name)], ','), '') AS added,
    coalesce(array_to_string(dropped_names, ','), '') AS dropped
FROM linked

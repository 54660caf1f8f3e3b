-- One row per field of each event.
WITH members AS MATERIALIZED (
    SELECT arrival_id, entity, landed_at, producer, declared, records[1] AS document, true AS nan_is_null,
        unnest(field_names) AS field
    FROM {{ parsed_events }}
)
SELECT *, list_contains(declared, field) AS is_declared FROM {{ typed_members }}

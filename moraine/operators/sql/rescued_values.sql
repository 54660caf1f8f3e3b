-- One row per rescued field of each Bronze row.
WITH members AS MATERIALIZED (
    SELECT entity, record_key, _ingested_at, _rescued_data AS document, false AS nan_is_null,
        unnest(list_distinct(try(json_keys(_rescued_data)))) AS field
    FROM {{ bronze_rows }}
)
FROM {{ typed_members }}

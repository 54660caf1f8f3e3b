-- Bronze after the load, with the versions of the new rows and the rescued names of all.
SELECT * REPLACE (coalesce(_schema_version, version) AS _schema_version),
    coalesce(array_to_string(list_sort(list_distinct(try(json_keys(_rescued_data)))), ','), '') AS rescued_fields
FROM {{ bronze_after_load }}
LEFT JOIN (SELECT arrival_id, version FROM {{ versioned_events }}) USING (arrival_id)

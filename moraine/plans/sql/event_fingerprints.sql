SELECT arrival_id, entity, field_list, schema_hash,
    coalesce(array_to_string(missing, ','), '') AS missing_fields,
    coalesce(array_to_string(undeclared, ','), '') AS unknown_fields
FROM {{ parsed_events }}

WITH members AS MATERIALIZED (
    SELECT arrival_id, entity, field, true AS nan_is_null, len(records)::INT AS record_count,
        unnest(records) AS document, generate_subscripts(records, 1)::INT AS record_no
    FROM {{ parsed_events }} JOIN {{ declared_fields }} USING (entity)
    WHERE place = 1
)
SELECT arrival_id, record_no, entity, record_count, as_text AS record_key,
    coalesce(array_to_string(list_sort(list_distinct(json_keys(document))), ','), '') AS field_list
FROM {{ typed_members }}

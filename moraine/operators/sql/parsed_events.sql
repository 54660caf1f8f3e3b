-- The files that are events, with their shapes.
SELECT *, coalesce(array_to_string(field_names, ','), '') AS field_list, md5(field_list) AS schema_hash,
    [name FOR name IN declared IF NOT list_contains(field_names, name)] AS missing,
    [name FOR name IN field_names IF NOT list_contains(declared, name)] AS undeclared
FROM (
    SELECT *, list_sort(list_distinct(flatten([json_keys(text) FOR text IN records IF json_valid(text)])))
        AS field_names
    FROM {{ routed_files }}
    WHERE route = 'event'
)
JOIN (SELECT entity, list(field ORDER BY field) AS declared FROM {{ declared_fields }} GROUP BY entity) USING (entity)

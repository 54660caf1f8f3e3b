WITH shapes AS (
    SELECT entity, schema_hash, field_list, sum(event_count)::BIGINT AS event_count, count(*) AS run_count,
        min(first_arrival_id) AS first_arrival_id, max(last_arrival_id) AS last_arrival_id
    FROM {{ schema_version_intervals }}
    GROUP BY ALL
), declared AS (
    SELECT entity, string_agg(field, ',' ORDER BY field) AS declared_list FROM {{ declared_fields }} GROUP BY entity
)
SELECT entity, schema_hash, field_list, event_count,
    event_count / sum(event_count) OVER (PARTITION BY entity) AS event_share,
    run_count, first_arrival_id, last_arrival_id, field_list = declared_list AS is_declared_shape,
    (row_number() OVER (PARTITION BY entity ORDER BY event_count DESC, first_arrival_id))::INT AS shape_rank
FROM shapes JOIN declared USING (entity)

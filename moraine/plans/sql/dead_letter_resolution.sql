WITH failed AS (
    SELECT *, if(file_name LIKE '%\_%\_%' ESCAPE '\', regexp_extract(file_name, '(?s)^[^_]*_[^_]*_(.*)\.json$', 1),
        NULL) AS record_key
    FROM {{ event_dead_letters }}
)
SELECT failed.arrival_id, entity, failed.reason, failed.record_key AS named_key,
    CASE WHEN stored.record_key IS NOT NULL THEN 'stored'
         WHEN delivered.record_key IS NOT NULL THEN 'redelivered' ELSE 'lost' END AS resolution,
    if(resolution = 'redelivered', delivered.arrival_id, NULL) AS resolved_by
FROM failed
LEFT JOIN {{ bronze_rows }} AS stored USING (entity, record_key)
LEFT JOIN {{ first_valid_events }} AS delivered USING (entity, record_key)

WITH outcomes AS (
    SELECT split_part(file_name, '_', 1) AS entity, arrival_id, outcome, version, status
    FROM {{ ingest_event_stream }} JOIN event_files USING (arrival_id)
    WHERE outcome != 'ignored'
), sizes AS (
    SELECT entity, count(*) AS stored_rows FROM {{ bronze_rows }} GROUP BY entity
)
SELECT entity, count(outcome) AS files,
    count(*) FILTER (outcome = 'unreadable') AS unreadable,
    count(*) FILTER (outcome = 'rejected') AS rejected,
    count(*) FILTER (outcome = 'duplicate') AS duplicates,
    count(*) FILTER (outcome = 'loaded') AS loaded,
    count(*) FILTER (status = 'DRIFT') AS drifts,
    coalesce(arg_max(version, arrival_id), max(version_no)) AS final_version,
    coalesce(max(stored_rows), 0) AS rows_before,
    rows_before + loaded AS rows_after
FROM (SELECT DISTINCT entity FROM {{ declared_fields }})
LEFT JOIN outcomes USING (entity) LEFT JOIN sizes USING (entity) LEFT JOIN schema_registry USING (entity)
GROUP BY entity

SELECT arrival_id, entity, file_name, reason, faulty_field AS field FROM {{ checked_events }} WHERE reason IS NOT NULL
UNION ALL
SELECT arrival_id, entity, file_name, route, NULL FROM {{ routed_files }} WHERE route = 'unreadable'

WITH loaded AS (SELECT arrival_id FROM {{ bronze_after_load }} WHERE is_new)
SELECT arrival_id,
    CASE WHEN files.route != 'event' THEN files.route WHEN reason IS NOT NULL THEN 'rejected'
         WHEN arrival_id IN (FROM loaded) THEN 'loaded' ELSE 'duplicate' END AS outcome,
    versioned.entity, if(reason IS NULL, record_key, NULL) AS record_key, version, status
FROM {{ routed_files }} AS files
LEFT JOIN {{ checked_events }} USING (arrival_id)
LEFT JOIN {{ versioned_events }} AS versioned USING (arrival_id)

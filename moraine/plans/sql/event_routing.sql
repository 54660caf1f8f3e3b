SELECT arrival_id, files.entity, files.route, len(field_names)::INT AS field_count
FROM {{ routed_files }} AS files LEFT JOIN {{ parsed_events }} USING (arrival_id)

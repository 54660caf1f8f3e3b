SELECT arrival_id, field, entity, lag(json_type) OVER arrivals AS old_type, json_type AS new_type,
    lag(arrival_id) OVER arrivals AS previous_arrival_id
FROM {{ event_values }}
WHERE json_type != 'null'
WINDOW arrivals AS (PARTITION BY entity, field ORDER BY arrival_id)
QUALIFY old_type != new_type

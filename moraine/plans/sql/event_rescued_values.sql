SELECT arrival_id, field, entity, json_type,
    if(json_type IN ('string', 'boolean'), text, NULL) AS text_value,
    if(json_type = 'number', try_cast(digits AS DECIMAL(38, 6)), NULL) AS number_value
FROM {{ event_values }}
WHERE NOT is_declared

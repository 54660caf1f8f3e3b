WITH sent AS (SELECT *, landed_at::DATE AS landing_date FROM {{ event_values }}),
days AS (SELECT entity, landed_at::DATE AS landing_date, count(*) AS event_count FROM {{ parsed_events }} GROUP BY ALL),
fields AS (SELECT entity, field, is_declared FROM sent UNION SELECT entity, field, true FROM {{ declared_fields }})
SELECT entity, landing_date, field, event_count, count(arrival_id) AS present_count, count(text) AS filled_count,
    present_count / event_count AS presence_rate, fields.is_declared
FROM days JOIN fields USING (entity) LEFT JOIN sent USING (entity, landing_date, field)
GROUP BY entity, landing_date, field, event_count, fields.is_declared

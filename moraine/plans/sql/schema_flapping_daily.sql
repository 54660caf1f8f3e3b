WITH linked AS (
    SELECT *, lag(schema_hash) OVER arrivals AS previous_hash, lead(schema_hash) OVER arrivals AS next_hash,
        arrival_id = min(arrival_id) OVER (PARTITION BY entity, schema_hash) AS is_first_of_shape
    FROM {{ parsed_events }}
    WINDOW arrivals AS (PARTITION BY entity ORDER BY arrival_id)
)
SELECT entity, landed_at::DATE AS landing_date, count(*) AS event_count,
    count(*) FILTER (schema_hash != previous_hash) AS changes,
    count(*) FILTER (schema_hash != previous_hash AND is_first_of_shape) AS novel_changes,
    count(*) FILTER (schema_hash != previous_hash AND NOT is_first_of_shape) AS "returns",
    count(*) FILTER (schema_hash != previous_hash AND previous_hash = next_hash) AS blips,
    changes / event_count AS change_rate
FROM linked
GROUP BY entity, landing_date

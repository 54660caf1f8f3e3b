WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY producer, entity, schema_version, schema_hash) AS alike
    FROM {{ checked_events }} WHERE reason IS NULL
), compared AS (
    SELECT *, first(schema_hash) OVER (PARTITION BY producer, entity, schema_version ORDER BY alike DESC, schema_hash)
        AS main_hash
    FROM counted
)
SELECT producer, entity, schema_version, count(*) AS event_count, count(DISTINCT schema_hash) AS shape_count, main_hash,
    count(*) FILTER (schema_hash != main_hash) AS deviating_events,
    min(arrival_id) FILTER (schema_hash != main_hash) AS first_deviation_id,
    shape_count > 1 AS is_unannounced
FROM compared
GROUP BY producer, entity, schema_version, main_hash

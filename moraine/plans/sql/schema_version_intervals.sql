WITH marked AS (
    SELECT *, schema_hash IS DISTINCT FROM lag(schema_hash) OVER (PARTITION BY entity ORDER BY arrival_id) AS opens_run
    FROM {{ parsed_events }}
), runs AS (
    SELECT entity, version, schema_hash, field_list, count(*) AS event_count, min(arrival_id) AS first_arrival_id,
        max(arrival_id) AS last_arrival_id, arg_min(landed_at, arrival_id) AS valid_from
    FROM (SELECT *, (sum(opens_run::INT) OVER (PARTITION BY entity ORDER BY arrival_id))::INT AS version FROM marked)
    GROUP BY ALL
)
SELECT *, lead(valid_from) OVER (PARTITION BY entity ORDER BY version) AS valid_to, valid_to IS NULL AS is_current
FROM runs

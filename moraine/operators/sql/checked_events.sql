-- Each event with its typed values, its rescue document and its first fault.
WITH judged AS (
    SELECT *, CASE kind WHEN 'text' THEN as_text IS NULL WHEN 'money' THEN as_money IS NULL
                        WHEN 'count' THEN as_count IS NULL WHEN 'time' THEN as_time IS NULL END AS is_unread
    FROM {{ event_values }} LEFT JOIN {{ declared_fields }} USING (entity, field)
), typed AS (
    SELECT arrival_id,
        arg_min(field, place) FILTER (is_unread AND text IS NOT NULL) AS bad_field,
        arg_min(field, place) FILTER (length(as_text) > max_length) AS long_field,
        max(as_text) FILTER (place = 1) AS record_key,
        max(as_text) FILTER (is_declared AND field = 'order_id') AS order_id,
        max(as_text) FILTER (is_declared AND field = 'customer_id') AS customer_id,
        max(as_text) FILTER (is_declared AND field = 'order_item_id') AS order_item_id,
        max(as_text) FILTER (is_declared AND field = 'payment_id') AS payment_id,
        max(as_text) FILTER (is_declared AND field = 'order_status') AS order_status,
        max(as_text) FILTER (is_declared AND field = 'customer_state') AS customer_state,
        max(as_text) FILTER (is_declared AND field = 'customer_city') AS customer_city,
        max(as_text) FILTER (is_declared AND field = 'payment_type') AS payment_type,
        max(as_money) FILTER (is_declared AND field = 'price') AS price,
        max(as_money) FILTER (is_declared AND field = 'freight_value') AS freight_value,
        max(as_count) FILTER (is_declared AND field = 'payment_installments') AS payment_installments,
        max(as_count) FILTER (field = 'schema_version') AS schema_version,
        max(as_time) FILTER (field = 'emitted_at') AS emitted_at,
        concat('{', string_agg(to_json(field) || ':' || if(text IS NULL, 'null', sent::VARCHAR), ',')
                    FILTER (NOT is_declared), '}') AS _rescued_data
    FROM judged
    GROUP BY arrival_id
)
SELECT *,
    CASE WHEN bad_field IS NOT NULL THEN 'bad_type' WHEN long_field IS NOT NULL THEN 'too_long'
         WHEN record_key IS NULL THEN 'null_key' END AS reason,
    coalesce(bad_field, long_field, if(record_key IS NULL, key_field, NULL)) AS faulty_field
FROM {{ parsed_events }}
LEFT JOIN typed USING (arrival_id)
JOIN (SELECT entity, field AS key_field FROM {{ declared_fields }} WHERE place = 1) USING (entity)

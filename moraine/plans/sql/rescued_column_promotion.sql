WITH remaining AS (
    SELECT record_key AS order_id, string_agg(field, ',' ORDER BY field) AS fields
    FROM {{ rescued_values }}
    WHERE entity = 'orders' AND field != 'loyalty_tier'
        AND (field != 'original_timestamp' OR text IS NOT NULL AND as_wall_time IS NULL)
    GROUP BY record_key
)
SELECT order_id, customer_id, order_status, emitted_at, loyalty_tier,
    if(is_restored, event_timestamp, NULL) AS original_timestamp, coalesce(fields, '') AS remaining_fields
FROM bronze_orders JOIN {{ restored_orders }} USING (order_id) LEFT JOIN remaining USING (order_id)

WITH rescued AS (
    SELECT record_key AS order_id, max(as_wall_time) FILTER (field = 'original_timestamp') AS original,
        max(text) FILTER (field = 'loyalty_tier') AS loyalty_tier
    FROM {{ rescued_values }} WHERE entity = 'orders' GROUP BY record_key
)
SELECT order_id, coalesce(original, emitted_at) AS event_timestamp, original IS NOT NULL AS is_restored,
    date_sub('second', event_timestamp, emitted_at) AS delay_seconds, loyalty_tier
FROM bronze_orders LEFT JOIN rescued USING (order_id)

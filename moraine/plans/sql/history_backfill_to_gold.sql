WITH loaded AS (
    FROM {{ loaded_history }}
), silver AS (
    SELECT (SELECT customer_state FROM loaded WHERE entity = 'customers' AND record_key = placed.customer_id)
        AS customer_state,
        (SELECT coalesce(sum(price), 0) FROM loaded WHERE entity = 'items' AND order_id = placed.order_id)
            AS total_value,
        false AS is_burst_event, NULL AS event_timestamp
    FROM loaded AS placed
    WHERE entity = 'orders'
)
SELECT * EXCLUDE (latest_activity_at) FROM {{ state_features }}

-- The first valid history event of each key, with the number of valid ones.
SELECT *, count(*) OVER (PARTITION BY entity, record_key) AS deliveries
FROM {{ history_events }}
WHERE length(record_key) <= 255
    AND coalesce(greatest(length(customer_id), length(customer_city)), 0) <= 255
    AND coalesce(greatest(length(order_status), length(customer_state), length(payment_type)), 0) <= 50
QUALIFY row_number() OVER (PARTITION BY entity, record_key ORDER BY line_no) = 1

-- The events of the kept orders, each with the line it comes from.
WITH kept AS (FROM {{ first_history_orders }} WHERE is_kept)
SELECT line_no, 'customers' AS entity, customer_id AS record_key, order_id, customer_id, customer_state, customer_city
FROM kept
UNION ALL BY NAME
SELECT line_no, 'orders' AS entity, order_id AS record_key, order_id, customer_id, order_status FROM kept
UNION ALL BY NAME
SELECT line_no, 'items' AS entity, order_id || '_' || order_item_id AS record_key, order_id,
    round(price, 2)::DECIMAL(18, 2) AS price, freight_value::DECIMAL(18, 2) AS freight_value
FROM history_items SEMI JOIN kept USING (order_id)
UNION ALL BY NAME
SELECT line_no, 'payments' AS entity, order_id || '_' || payment_sequential AS record_key, order_id,
    payment_type, payment_installments
FROM history_payments SEMI JOIN kept USING (order_id)

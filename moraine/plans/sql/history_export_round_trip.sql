SELECT entity, record_key, IF(entity = 'customers', NULL, order_id) AS order_id, customer_id, customer_state,
    customer_city, order_status, price, freight_value, payment_type, payment_installments, deliveries
FROM {{ loaded_history }}

-- The four Bronze tables as one.
SELECT 'orders' AS entity, order_id AS record_key, * FROM bronze_orders
UNION ALL BY NAME SELECT 'customers' AS entity, customer_id AS record_key, * FROM bronze_customers
UNION ALL BY NAME SELECT 'items' AS entity, order_item_id AS record_key, * FROM bronze_items
UNION ALL BY NAME SELECT 'payments' AS entity, payment_id AS record_key, * FROM bronze_payments

SELECT entity, record_key, parent_key, if(parent_key IS NULL, 'null_reference', 'no_parent') AS reason, lost_value,
    _ingested_at
FROM (
    SELECT 'items' AS entity, order_item_id AS record_key, bronze_items.order_id AS parent_key,
        healed_price AS lost_value, _ingested_at
    FROM bronze_items ANTI JOIN bronze_orders USING (order_id) JOIN {{ healed_items }} USING (order_item_id)
    UNION ALL
    SELECT 'payments', payment_id, order_id, NULL, _ingested_at FROM bronze_payments
        ANTI JOIN bronze_orders USING (order_id)
    UNION ALL
    SELECT 'orders', order_id, customer_id, NULL, _ingested_at FROM bronze_orders
        ANTI JOIN bronze_customers USING (customer_id)
)

WITH exported AS (
    FROM {{ history_events }}
    WHERE record_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY entity, record_key ORDER BY line_no) = 1
), loaded AS (
    FROM {{ bronze_rows }} LEFT JOIN (SELECT order_item_id, healed_price FROM {{ healed_items }}) USING (order_item_id)
)
SELECT entity, record_key, if(_ingested_at IS NULL, 'missing', 'different') AS status,
    if(status = 'missing', NULL, concat_ws(',',
        if(exported.customer_city IS DISTINCT FROM loaded.customer_city, 'customer_city', NULL),
        if(exported.customer_id IS DISTINCT FROM loaded.customer_id, 'customer_id', NULL),
        if(exported.customer_state IS DISTINCT FROM loaded.customer_state, 'customer_state', NULL),
        if(exported.freight_value IS DISTINCT FROM loaded.freight_value, 'freight_value', NULL),
        if(exported.order_id IS DISTINCT FROM loaded.order_id AND entity != 'customers', 'order_id', NULL),
        if(exported.order_status IS DISTINCT FROM loaded.order_status, 'order_status', NULL),
        if(exported.payment_installments IS DISTINCT FROM loaded.payment_installments, 'payment_installments', NULL),
        if(exported.payment_type IS DISTINCT FROM loaded.payment_type, 'payment_type', NULL),
        if(exported.price IS DISTINCT FROM loaded.healed_price, 'price', NULL)
    )) AS differing_fields
FROM exported LEFT JOIN loaded USING (entity, record_key)
WHERE differing_fields IS DISTINCT FROM ''

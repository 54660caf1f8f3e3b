WITH lines AS MATERIALIZED (FROM {{ healed_items }})
SELECT placed.order_id, buyer.customer_state, buyer.customer_city, placed.order_status,
    basket.item_count, basket.total_value, basket.freight_value, paid.*,
    restored.event_timestamp, restored.loyalty_tier, basket.is_burst_event, placed.schema_version, placed._ingested_at
FROM bronze_orders AS placed
JOIN {{ restored_orders }} AS restored USING (order_id)
LEFT JOIN bronze_customers AS buyer USING (customer_id),
LATERAL (
    SELECT count(*) AS item_count, coalesce(sum(healed_price), 0)::DECIMAL(28, 2) AS total_value,
        coalesce(sum(lines.freight_value), 0)::DECIMAL(28, 2) AS freight_value, count(*) FILTER (is_burst) > 0
            AS is_burst_event
    FROM lines WHERE lines.order_id = placed.order_id
) AS basket,
LATERAL (
    SELECT max(COLUMNS(['payment_type', 'payment_installments']))
    FROM bronze_payments WHERE bronze_payments.order_id = placed.order_id
) AS paid

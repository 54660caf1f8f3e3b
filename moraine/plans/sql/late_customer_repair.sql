SELECT waiting.order_id, customer_id, arrival_id IS NOT NULL AS is_repaired, customer_state, customer_city, arrival_id,
    date_sub('second', _ingested_at, landed_at) AS waited_seconds
FROM (FROM bronze_orders ANTI JOIN bronze_customers USING (customer_id) WHERE customer_id IS NOT NULL) AS waiting
LEFT JOIN (FROM {{ first_valid_events }} WHERE entity = 'customers') USING (customer_id)

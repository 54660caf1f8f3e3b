SELECT customer_state, count(*) AS item_count,
    coalesce(sum(healed_price) FILTER (price_source = 'price'), 0)::DECIMAL(28, 2) AS plain_revenue,
    count(*) FILTER (price_source = 'rescued') AS rescued_items,
    coalesce(sum(healed_price) FILTER (price_source = 'rescued'), 0)::DECIMAL(28, 2) AS recovered_revenue,
    count(*) FILTER (price_source = 'missing') AS unpriced_items,
    count(*) FILTER (freight_value IS NULL) AS items_without_freight,
    count(DISTINCT order_id) FILTER (price_source != 'price' OR freight_value IS NULL) AS drifted_orders
FROM {{ healed_items }} JOIN bronze_orders USING (order_id) LEFT JOIN bronze_customers USING (customer_id)
GROUP BY customer_state

WITH buyers AS (
    SELECT customer_id, customer_state, count(*) AS total_orders, count(*) FILTER (is_burst_event) AS burst_orders,
        (sum(item_count) FILTER (is_burst_event))::BIGINT AS burst_items,
        (sum(total_value) FILTER (is_burst_event))::DECIMAL(28, 2) AS burst_value
    FROM {{ silver_cleaned_orders }} JOIN bronze_orders USING (order_id)
    WHERE customer_id IS NOT NULL
    GROUP BY ALL
)
SELECT customer_id, (row_number() OVER (ORDER BY burst_orders DESC, burst_value DESC, customer_id))::INT AS place,
    * EXCLUDE (customer_id)
FROM buyers
WHERE burst_orders > 0
QUALIFY place <= 100

-- The per-state figures over the caller's "silver". The average is rounded in whole numbers of cents.
SELECT customer_state, count(*) AS total_orders, sum(total_value)::DECIMAL(28, 2) AS total_revenue,
    (sign(total_revenue) * (((abs(total_revenue) * 200)::HUGEINT + total_orders) // (2 * total_orders))::DECIMAL(28, 0)
        * 0.01)::DECIMAL(18, 2) AS avg_order_value,
    count(*) FILTER (is_burst_event) AS suspicious_burst_count,
    max(event_timestamp) AS latest_activity_at
FROM silver
GROUP BY customer_state

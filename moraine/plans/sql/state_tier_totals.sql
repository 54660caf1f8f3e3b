SELECT ['state_tier', 'state', 'tier', 'all'][grouping(customer_state, tier) + 1] AS level, customer_state, tier,
    count(*) AS order_count, coalesce(sum(total_value), 0)::DECIMAL(28, 2) AS total_revenue,
    count(*) FILTER (is_burst_event) AS burst_orders
FROM (SELECT *, coalesce(loyalty_tier, 'unassigned') AS tier FROM {{ silver_cleaned_orders }})
GROUP BY CUBE (customer_state, tier)

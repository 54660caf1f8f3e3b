WITH cutoff AS (SELECT max(_ingested_at) - INTERVAL 7 DAYS FROM bronze_orders),
early_orders AS (FROM bronze_orders WHERE _ingested_at <= (FROM cutoff)),
early_customers AS (FROM bronze_customers WHERE _ingested_at <= (FROM cutoff)),
early_items AS (FROM bronze_items WHERE _ingested_at <= (FROM cutoff)),
earlier AS (
    WITH bronze_orders AS (FROM early_orders), bronze_customers AS (FROM early_customers),
        bronze_items AS (FROM early_items)
    FROM {{ gold_state_revenue_features }}
)
SELECT coalesce(earlier.customer_state, today.customer_state) AS customer_state, (FROM cutoff) AS cutoff,
    coalesce(earlier.total_orders, 0) AS orders_then, coalesce(earlier.total_revenue, 0) AS revenue_then,
    coalesce(earlier.suspicious_burst_count, 0) AS bursts_then,
    coalesce(today.total_orders, 0) AS orders_now, coalesce(today.total_revenue, 0) AS revenue_now,
    coalesce(today.suspicious_burst_count, 0) AS bursts_now
FROM earlier
FULL JOIN {{ gold_state_revenue_features }} AS today ON earlier.customer_state IS NOT DISTINCT FROM today.customer_state

SELECT 'bronze' AS layer, 'orders' AS table_name, 8 AS column_count, count(*) AS row_count FROM bronze_orders
UNION ALL SELECT 'bronze', 'customers', 8, count(*) FROM bronze_customers
UNION ALL SELECT 'bronze', 'items', 9, count(*) FROM bronze_items
UNION ALL SELECT 'bronze', 'payments', 9, count(*) FROM bronze_payments
UNION ALL SELECT 'silver', 'cleaned_orders', 14, count(*) FROM {{ silver_cleaned_orders }}
UNION ALL SELECT 'gold', 'state_revenue_features', 6, count(*) FROM {{ gold_state_revenue_features }}
UNION ALL SELECT 'gold', 'loyalty_tier_metrics', 3, count(*) FROM {{ gold_loyalty_tier_metrics }}

-- Silver over Bronze after the load.
WITH loaded AS MATERIALIZED (FROM {{ bronze_after_load }})
FROM (
    WITH bronze_orders AS (SELECT * EXCLUDE (entity, record_key) FROM loaded WHERE entity = 'orders'),
        bronze_customers AS (SELECT * EXCLUDE (entity, record_key) FROM loaded WHERE entity = 'customers'),
        bronze_items AS (SELECT * EXCLUDE (entity, record_key) FROM loaded WHERE entity = 'items'),
        bronze_payments AS (SELECT * EXCLUDE (entity, record_key) FROM loaded WHERE entity = 'payments')
    FROM {{ silver_cleaned_orders }}
)

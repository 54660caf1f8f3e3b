WITH old_rows AS (SELECT * EXCLUDE (_ingested_at) FROM {{ silver_cleaned_orders }})
SELECT *, if(order_id IN (SELECT order_id FROM old_rows), 'update', 'insert') AS change_type
FROM (SELECT * EXCLUDE (_ingested_at) FROM {{ silver_after_load }} EXCEPT FROM old_rows)

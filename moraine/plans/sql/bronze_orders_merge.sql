SELECT order_id, customer_id, order_status, emitted_at, schema_version, _schema_version, rescued_fields, is_new
FROM {{ merged_rows }} WHERE entity = 'orders'

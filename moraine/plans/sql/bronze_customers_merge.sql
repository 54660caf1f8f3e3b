SELECT customer_id, customer_state, customer_city, emitted_at, schema_version, _schema_version, rescued_fields, is_new
FROM {{ merged_rows }} WHERE entity = 'customers'

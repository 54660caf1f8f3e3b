SELECT order_item_id, order_id, price, freight_value, emitted_at, schema_version, _schema_version, rescued_fields,
    is_new
FROM {{ merged_rows }} WHERE entity = 'items'

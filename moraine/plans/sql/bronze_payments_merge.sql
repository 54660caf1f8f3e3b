SELECT payment_id, order_id, payment_type, payment_installments, emitted_at, schema_version, _schema_version,
    rescued_fields, is_new
FROM {{ merged_rows }} WHERE entity = 'payments'

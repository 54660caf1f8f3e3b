-- Each entity's declared fields in column order; the first is the key.
FROM (VALUES
    ('orders', 1, 'order_id', 'text', 255),
    ('orders', 2, 'customer_id', 'text', 255),
    ('orders', 3, 'order_status', 'text', 50),
    ('customers', 1, 'customer_id', 'text', 255),
    ('customers', 2, 'customer_state', 'text', 50),
    ('customers', 3, 'customer_city', 'text', 255),
    ('items', 1, 'order_item_id', 'text', 255),
    ('items', 2, 'order_id', 'text', 255),
    ('items', 3, 'price', 'money', NULL),
    ('items', 4, 'freight_value', 'money', NULL),
    ('payments', 1, 'payment_id', 'text', 255),
    ('payments', 2, 'order_id', 'text', 255),
    ('payments', 3, 'payment_type', 'text', 50),
    ('payments', 4, 'payment_installments', 'count', NULL)
) AS own(entity, place, field, kind, max_length)
UNION ALL
SELECT unnest(['orders', 'customers', 'items', 'payments']), *
FROM (VALUES (5, 'emitted_at', 'time', NULL), (6, 'schema_version', 'count', NULL))

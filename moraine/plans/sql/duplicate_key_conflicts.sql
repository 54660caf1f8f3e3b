WITH skipped AS (
    SELECT entity, record_key, sent.arrival_id, kept.is_new, list_distinct([
        if(sent.customer_city IS DISTINCT FROM kept.customer_city, 'customer_city', NULL),
        if(sent.customer_id IS DISTINCT FROM kept.customer_id, 'customer_id', NULL),
        if(sent.customer_state IS DISTINCT FROM kept.customer_state, 'customer_state', NULL),
        if(sent.freight_value IS DISTINCT FROM kept.freight_value, 'freight_value', NULL),
        if(sent.order_id IS DISTINCT FROM kept.order_id, 'order_id', NULL),
        if(sent.order_status IS DISTINCT FROM kept.order_status, 'order_status', NULL),
        if(sent.payment_installments IS DISTINCT FROM kept.payment_installments, 'payment_installments', NULL),
        if(sent.payment_type IS DISTINCT FROM kept.payment_type, 'payment_type', NULL),
        if(sent.price IS DISTINCT FROM kept.price, 'price', NULL)
    ]) AS differing
    FROM {{ checked_events }} AS sent JOIN {{ bronze_after_load }} AS kept USING (entity, record_key)
    WHERE sent.reason IS NULL AND sent.arrival_id IS DISTINCT FROM kept.arrival_id
)
SELECT entity, record_key, if(is_new, 'event', 'stored') AS kept_from, count(*) AS skipped_events,
    count(*) FILTER (len(differing) > 0) AS conflicting_events,
    coalesce(array_to_string(list_sort(list_distinct(flatten(list(differing)))), ','), '') AS conflicting_fields,
    max(arrival_id) AS last_arrival_id
FROM skipped
GROUP BY entity, record_key, is_new

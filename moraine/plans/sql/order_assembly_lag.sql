WITH pieces AS (
    SELECT order_id, 1 AS place, 'order' AS piece, _ingested_at AS loaded_at FROM bronze_orders
    UNION ALL SELECT order_id, 2, 'customer', bronze_customers._ingested_at
    FROM bronze_orders JOIN bronze_customers USING (customer_id)
    UNION ALL SELECT order_id, 3, 'items', _ingested_at FROM bronze_items
    UNION ALL SELECT order_id, 4, 'payments', _ingested_at FROM bronze_payments
), assembled AS (
    SELECT order_id, list(DISTINCT piece) AS present, max(loaded_at) AS settled_at,
        first(piece ORDER BY loaded_at DESC, place) AS last_piece
    FROM pieces GROUP BY order_id
)
SELECT order_id,
    coalesce(array_to_string([name FOR name IN ['customer', 'items', 'payments'] IF NOT list_contains(present, name)],
        ','), '')
        AS missing_pieces,
    settled_at, date_sub('second', _ingested_at, settled_at) AS lag_seconds, last_piece
FROM bronze_orders JOIN assembled USING (order_id)

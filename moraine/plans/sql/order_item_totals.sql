SELECT order_id, count(*) AS item_count, coalesce(sum(healed_price), 0)::DECIMAL(28, 2) AS total_value,
    coalesce(sum(freight_value), 0)::DECIMAL(28, 2) AS freight_value, count(*) FILTER (is_burst) > 0 AS is_burst_event
FROM {{ healed_items }}
WHERE order_id IS NOT NULL
GROUP BY ALL

WITH rescued AS (
    SELECT record_key AS order_item_id, max(as_money) FILTER (field = 'item_price') AS item_price,
        max(as_flag) FILTER (field = 'burst_flag') AS burst_flag
    FROM {{ rescued_values }} WHERE entity = 'items' GROUP BY record_key
)
SELECT order_item_id, order_id, coalesce(price, item_price) AS healed_price,
    CASE WHEN price IS NOT NULL THEN 'price'
        WHEN item_price IS NOT NULL THEN 'rescued' ELSE 'missing' END AS price_source,
    freight_value, coalesce(burst_flag, false) AS is_burst
FROM bronze_items LEFT JOIN rescued USING (order_item_id)

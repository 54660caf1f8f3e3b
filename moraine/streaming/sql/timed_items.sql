-- The first valid event of each item, healed, if it has a time.
WITH rescued AS (
    SELECT arrival_id, max(as_money) FILTER (field = 'item_price') AS item_price,
        max(as_flag) FILTER (field = 'burst_flag') AS burst_flag
    FROM {{ event_values }} GROUP BY arrival_id
)
SELECT producer, order_id, emitted_at, coalesce(price, item_price) AS healed_price,
    coalesce(burst_flag, false) AS is_burst
FROM {{ first_valid_events }} JOIN rescued USING (arrival_id)
WHERE entity = 'items' AND emitted_at IS NOT NULL

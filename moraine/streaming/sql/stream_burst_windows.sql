SELECT window_start, count(*) AS item_count, count(*) FILTER (is_burst) AS burst_items,
    count(DISTINCT order_id) FILTER (is_burst) AS burst_orders,
    coalesce(sum(healed_price) FILTER (is_burst), 0)::DECIMAL(28, 2) AS burst_value
FROM (SELECT *, time_bucket(INTERVAL 5 MINUTES, emitted_at) - to_minutes(unnest([0, 5])) AS window_start
    FROM {{ timed_items }})
GROUP BY window_start
HAVING burst_items > 0

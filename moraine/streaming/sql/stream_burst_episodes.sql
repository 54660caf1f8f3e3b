WITH marked AS (
    SELECT *, emitted_at > lag(emitted_at) OVER (PARTITION BY producer ORDER BY emitted_at) + INTERVAL 5 MINUTES
        AS follows_gap
    FROM {{ timed_items }} WHERE is_burst
)
SELECT producer, min(emitted_at) AS episode_start, max(emitted_at) AS episode_end, count(*) AS item_count,
    count(DISTINCT order_id) AS order_count, coalesce(sum(healed_price), 0)::DECIMAL(28, 2) AS total_value
FROM (SELECT *, count(*) FILTER (follows_gap) OVER (PARTITION BY producer ORDER BY emitted_at) AS episode FROM marked)
GROUP BY producer, episode

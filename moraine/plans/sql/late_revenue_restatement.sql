WITH dated AS (
    SELECT total_value, emitted_at::DATE AS booked_day, event_timestamp::DATE AS true_day,
        booked_day IS DISTINCT FROM true_day AS is_moved
    FROM {{ silver_cleaned_orders }} JOIN bronze_orders USING (order_id)
), booked AS (
    SELECT booked_day, count(*) AS n, sum(total_value) AS revenue, count(*) FILTER (is_moved) AS moved
        FROM dated GROUP BY ALL
), restored AS (
    SELECT true_day, count(*) AS n, sum(total_value) AS revenue, count(*) FILTER (is_moved) AS moved
        FROM dated GROUP BY ALL
)
SELECT coalesce(booked_day, true_day) AS day,
    coalesce(booked.n, 0) AS booked_orders, coalesce(booked.revenue, 0)::DECIMAL(28, 2) AS booked_revenue,
    coalesce(restored.n, 0) AS true_orders, coalesce(restored.revenue, 0)::DECIMAL(28, 2) AS true_revenue,
    coalesce(restored.moved, 0) AS moved_in, coalesce(booked.moved, 0) AS moved_out
FROM booked FULL JOIN restored ON booked_day IS NOT DISTINCT FROM true_day

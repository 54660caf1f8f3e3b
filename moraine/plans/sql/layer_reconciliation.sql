WITH silver AS MATERIALIZED {{ silver_cleaned_orders }}, lines AS {{ healed_items }},
totals AS (
    SELECT unnest(['orders', 'items', 'revenue', 'freight']) AS measure,
        unnest((SELECT [(SELECT count(*) FROM bronze_orders), count(*), sum(healed_price), sum(freight_value)]
            FROM lines)) AS in_bronze,
        unnest((SELECT [0, count(*), sum(healed_price), sum(freight_value)] FROM lines
            ANTI JOIN bronze_orders USING (order_id))) AS lost,
        unnest((SELECT [count(*), sum(item_count)::BIGINT, sum(total_value), sum(freight_value)] FROM silver))
            AS in_silver,
        unnest((SELECT [coalesce(sum(total_orders), 0)::BIGINT, NULL, coalesce(sum(total_revenue), 0)]
            FROM {{ state_features }})) AS by_state,
        unnest((SELECT [coalesce(sum(order_count), 0)::BIGINT, NULL, coalesce(sum(total_revenue), 0)]
            FROM {{ tier_metrics }})) AS by_tier
)
SELECT measure, coalesce(in_bronze, 0)::DECIMAL(28, 2) AS bronze_total, coalesce(lost, 0)::DECIMAL(28, 2) AS orphaned,
    coalesce(in_silver, 0)::DECIMAL(28, 2) AS silver_total,
    by_state::DECIMAL(28, 2) AS gold_state_total, by_tier::DECIMAL(28, 2) AS gold_tier_total,
    list_unique([bronze_total - orphaned, silver_total, gold_state_total, gold_tier_total]) = 1 AS is_balanced
FROM totals

WITH silver AS (
    SELECT false AS is_after, customer_state, loyalty_tier, total_value FROM {{ silver_cleaned_orders }}
    UNION ALL SELECT true, customer_state, loyalty_tier, total_value FROM {{ silver_after_load }}
), loaded AS MATERIALIZED (
    FROM {{ bronze_after_load }}
), prices AS (
    WITH bronze_items AS (SELECT * EXCLUDE (entity, record_key) FROM loaded WHERE entity = 'items')
    SELECT 'items' AS entity, order_item_id AS record_key, healed_price FROM {{ healed_items }}
), amounts(table_name, is_after, amount) AS (
    SELECT 'bronze.' || entity, unnest(IF(is_new, [true], [true, false])), healed_price
    FROM loaded LEFT JOIN prices USING (entity, record_key)
    UNION ALL SELECT 'silver.cleaned_orders', is_after, total_value FROM silver
    UNION ALL SELECT 'gold.state_revenue_features', is_after, sum(total_value) FROM silver
    GROUP BY is_after, customer_state
    UNION ALL SELECT 'gold.loyalty_tier_metrics', is_after, sum(total_value) FROM silver
    GROUP BY is_after, coalesce(loyalty_tier, 'unassigned')
), layers(table_name, empty_revenue) AS (
    VALUES ('bronze.orders', NULL), ('bronze.customers', NULL), ('bronze.items', 0), ('bronze.payments', NULL),
        ('silver.cleaned_orders', 0), ('gold.state_revenue_features', 0), ('gold.loyalty_tier_metrics', 0)
), sizes AS (
    SELECT table_name, count(*) FILTER (NOT is_after) AS rows_before, count(*) FILTER (is_after) AS rows_after,
        coalesce(sum(amount) FILTER (NOT is_after), empty_revenue)::DECIMAL(28, 2) AS revenue_before,
        coalesce(sum(amount) FILTER (is_after), empty_revenue)::DECIMAL(28, 2) AS revenue_after
    FROM layers LEFT JOIN amounts USING (table_name)
    GROUP BY table_name, empty_revenue
)
SELECT table_name, coalesce(status_after, 'OK') AS status, version_no,
    rows_before, rows_after, revenue_before, revenue_after
FROM sizes
FULL JOIN {{ events_to_impact_report }} USING (table_name)
LEFT JOIN (SELECT 'bronze.' || entity AS table_name, version_no FROM {{ registry_upsert }}) USING (table_name)

-- The per-tier figures over the caller's "silver".
SELECT coalesce(loyalty_tier, 'unassigned') AS tier, count(*) AS order_count,
    sum(total_value)::DECIMAL(28, 2) AS total_revenue
FROM silver
GROUP BY tier

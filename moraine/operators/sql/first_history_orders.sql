-- Each exported order's first record, with its customer's first address.
SELECT *, has_customer IS NOT NULL AS is_kept
FROM (FROM history_orders WHERE order_id IS NOT NULL QUALIFY line_no = min(line_no) OVER (PARTITION BY order_id))
LEFT JOIN (
    SELECT * EXCLUDE (line_no), true AS has_customer
    FROM history_customers QUALIFY line_no = min(line_no) OVER (PARTITION BY customer_id)
) USING (customer_id)

WITH firsts AS {{ first_history_orders }}
FROM (
    SELECT 'history_orders' AS source_table, sent.line_no, order_id AS record_id,
        CASE WHEN order_id IS NULL THEN 'null_id' WHEN sent.line_no > firsts.line_no THEN 'repeated'
             WHEN NOT is_kept THEN 'no_customer' END AS reason
    FROM history_orders AS sent LEFT JOIN firsts USING (order_id)
    UNION ALL
    SELECT 'history_customers', line_no, customer_id,
        CASE WHEN customer_id IS NULL THEN 'null_id'
            WHEN line_no > min(line_no) OVER (PARTITION BY customer_id) THEN 'repeated'
             WHEN customer_id NOT IN (SELECT customer_id FROM firsts WHERE is_kept) THEN 'no_order' END
    FROM history_customers
    UNION ALL
    SELECT source_table, sent.line_no, order_id,
        CASE WHEN order_id IS NULL THEN 'null_id' WHEN is_kept IS NULL THEN 'no_order'
            WHEN NOT is_kept THEN 'order_skipped' END
    FROM (
        SELECT 'history_items' AS source_table, line_no, order_id FROM history_items
        UNION ALL SELECT 'history_payments', line_no, order_id FROM history_payments
    ) AS sent LEFT JOIN firsts USING (order_id)
)
WHERE reason IS NOT NULL

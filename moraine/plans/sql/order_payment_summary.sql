SELECT order_id, max(COLUMNS(['payment_type', 'payment_installments']))
FROM bronze_payments WHERE order_id IS NOT NULL GROUP BY ALL

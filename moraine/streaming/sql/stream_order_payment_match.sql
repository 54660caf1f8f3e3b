WITH firsts AS {{ first_valid_events }}
SELECT placed.order_id, paid.payment_id, placed.landed_at AS order_landed_at, paid.payment_type,
    date_sub('second', placed.landed_at, paid.landed_at) AS gap_seconds
FROM (FROM firsts WHERE entity = 'orders') AS placed
LEFT JOIN (FROM firsts WHERE entity = 'payments') AS paid
    ON paid.order_id = placed.order_id
    AND paid.landed_at BETWEEN placed.landed_at - INTERVAL 1 HOUR AND placed.landed_at + INTERVAL 1 HOUR

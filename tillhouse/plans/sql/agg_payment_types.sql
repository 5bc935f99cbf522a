SELECT order_id,
    (row_number() OVER (PARTITION BY order_id ORDER BY payment_type) - 1)::INT AS position,
    payment_type
FROM (SELECT DISTINCT order_id, payment_type FROM raw_payments)
WHERE order_id IS NOT NULL AND payment_type IS NOT NULL

-- uses: orders_clean, payment_summary
SELECT order_id, order_status,
    total_payment_value, coalesce(payment_types, '') AS payment_types, max_installments
FROM orders_clean LEFT JOIN payment_summary USING (order_id)

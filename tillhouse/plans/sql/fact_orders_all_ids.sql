-- uses: measured_orders, accounts, payment_summary, review_summary
SELECT o.* EXCLUDE (delivery_days, estimated_days, is_late_delivery, purchase_year, purchase_month),
    customer_unique_id, customer_city, customer_state,
    total_payment_value, coalesce(payment_types, '') AS payment_types, max_installments,
    review_score, review_comment_title,
    delivery_days, estimated_days, is_late_delivery, purchase_year, purchase_month
FROM measured_orders o
JOIN accounts USING (customer_id)
LEFT JOIN payment_summary USING (order_id)
LEFT JOIN review_summary USING (order_id)

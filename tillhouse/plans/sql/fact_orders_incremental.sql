-- uses: orders_upsert, accounts, payment_summary, review_summary
SELECT o.* EXCLUDE (exported_at, outcome),
    customer_unique_id, customer_city, customer_state,
    total_payment_value, coalesce(payment_types, '') AS payment_types, max_installments,
    review_score, review_comment_title,
    (order_delivered_customer_date::DATE - order_purchase_timestamp::DATE)::INT AS delivery_days,
    (order_estimated_delivery_date::DATE - order_purchase_timestamp::DATE)::INT AS estimated_days,
    order_delivered_customer_date > order_estimated_delivery_date AS is_late_delivery,
    year(order_purchase_timestamp)::INT AS purchase_year,
    month(order_purchase_timestamp)::INT AS purchase_month
FROM orders_upsert o
JOIN accounts USING (customer_id)
LEFT JOIN payment_summary USING (order_id)
LEFT JOIN review_summary USING (order_id)

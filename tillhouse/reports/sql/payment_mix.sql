-- uses: measured_orders, payment_summary, cents_paid
SELECT purchase_year, purchase_month, coalesce(payment_types, '') AS payment_types,
    count(*) AS order_count,
    count(*) / sum(count(*)) OVER (PARTITION BY purchase_year, purchase_month) AS month_share,
    coalesce(sum(paid_cents), 0)::BIGINT AS paid_cents,
    count(*) FILTER (max_installments > 1) AS instalment_orders,
    avg(max_installments) AS mean_installments
FROM measured_orders
LEFT JOIN payment_summary USING (order_id)
LEFT JOIN cents_paid USING (order_id)
WHERE purchase_year IS NOT NULL
GROUP BY 1, 2, 3

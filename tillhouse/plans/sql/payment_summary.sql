-- uses: agg_payment_total
SELECT order_id, total_payment_value,
    coalesce(string_agg(DISTINCT payment_type, ',' ORDER BY payment_type), '') AS payment_types,
    max(payment_installments) AS max_installments
FROM agg_payment_total JOIN raw_payments USING (order_id)
GROUP BY order_id, total_payment_value

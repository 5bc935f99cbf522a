-- uses: cast_money
SELECT order_id, sum(amount) AS total_payment_value
FROM cast_money
WHERE order_id IS NOT NULL
GROUP BY order_id

-- uses: orders_clean, dim_customers, accounts, sales_in_cents
SELECT order_id, customer_id,
    if(customer_id IN (SELECT customer_id FROM accounts),
        'discarded_customer_id', 'unknown_customer') AS reason,
    count(product_id) AS line_count,
    coalesce(sum(price_cents), 0)::BIGINT AS revenue_cents
FROM orders_clean
ANTI JOIN dim_customers USING (customer_id)
LEFT JOIN sales_in_cents USING (order_id)
GROUP BY order_id, customer_id

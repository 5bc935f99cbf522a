-- uses: fact_orders
SELECT * FROM fact_orders ORDER BY order_id LIMIT 5

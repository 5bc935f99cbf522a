-- uses: fact_orders
SELECT order_id, customer_id, customer_unique_id, customer_city, customer_state FROM fact_orders

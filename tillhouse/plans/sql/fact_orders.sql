-- uses: fact_orders_all_ids, dim_customers
SELECT * FROM fact_orders_all_ids SEMI JOIN dim_customers USING (customer_id)

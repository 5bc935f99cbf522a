-- uses: least_customer_rows
SELECT * FROM least_customer_rows
QUALIFY customer_id = min(customer_id) OVER (PARTITION BY customer_unique_id)

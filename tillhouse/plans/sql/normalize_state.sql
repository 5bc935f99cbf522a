SELECT customer_id, customer_state, upper(trim(customer_state, ' ')) AS state FROM raw_customers

SELECT customer_id, customer_city, lower(trim(customer_city, ' ')) AS city FROM raw_customers

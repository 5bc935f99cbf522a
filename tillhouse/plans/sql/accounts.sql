-- uses: least_customer_rows
SELECT * REPLACE (
    lower(trim(customer_city, ' ')) AS customer_city,
    upper(trim(customer_state, ' ')) AS customer_state)
FROM least_customer_rows

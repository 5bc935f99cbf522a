-- uses: person_orders
WITH persons AS (
    SELECT customer_unique_id, date_trunc('month', min(purchase_date))::DATE AS cohort_month
    FROM person_orders
    GROUP BY customer_unique_id
), sizes AS (
    SELECT cohort_month, count(*) AS cohort_size FROM persons GROUP BY cohort_month
)
SELECT cohort_month, date_diff('month', cohort_month, purchase_date)::INT AS months_since,
    cohort_size,
    count(DISTINCT customer_unique_id) AS active_buyers,
    count(*) AS order_count,
    active_buyers / cohort_size AS retention
FROM person_orders JOIN persons USING (customer_unique_id) JOIN sizes USING (cohort_month)
GROUP BY 1, 2, 3

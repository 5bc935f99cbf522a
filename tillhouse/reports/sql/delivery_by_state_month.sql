-- uses: fact_orders
SELECT coalesce(customer_state, 'unknown') AS customer_state, purchase_year, purchase_month,
    count(*) AS order_count,
    count(is_late_delivery) AS judged_orders,
    count(*) FILTER (is_late_delivery) AS late_orders,
    late_orders / nullif(judged_orders, 0) AS late_rate,
    avg(delivery_days) AS mean_delivery_days,
    avg(estimated_days) AS mean_estimated_days
FROM fact_orders
WHERE order_purchase_timestamp IS NOT NULL
GROUP BY 1, 2, 3

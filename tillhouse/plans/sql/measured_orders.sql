-- uses: orders_clean
SELECT *,
    (order_delivered_customer_date::DATE - order_purchase_timestamp::DATE)::INT AS delivery_days,
    (order_estimated_delivery_date::DATE - order_purchase_timestamp::DATE)::INT AS estimated_days,
    order_delivered_customer_date > order_estimated_delivery_date AS is_late_delivery,
    year(order_purchase_timestamp)::INT AS purchase_year,
    month(order_purchase_timestamp)::INT AS purchase_month
FROM orders_clean

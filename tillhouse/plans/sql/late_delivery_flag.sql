-- uses: measured_orders
SELECT order_id, order_delivered_customer_date, order_estimated_delivery_date, is_late_delivery
FROM measured_orders

-- uses: measured_orders
SELECT order_id, delivery_days, estimated_days FROM measured_orders

-- uses: measured_orders
SELECT order_id, order_purchase_timestamp, purchase_year, purchase_month FROM measured_orders

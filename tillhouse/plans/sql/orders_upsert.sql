-- uses: orders_clean, newest_order_versions
SELECT *, if(order_id IN (SELECT order_id FROM orders_clean), 'updated', 'inserted') AS outcome
FROM newest_order_versions
UNION ALL
SELECT *, NULL, 'kept' FROM orders_clean ANTI JOIN newest_order_versions USING (order_id)

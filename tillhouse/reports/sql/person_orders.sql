-- uses: fact_orders_all_ids
SELECT order_id, customer_unique_id, order_purchase_timestamp::DATE AS purchase_date
FROM fact_orders_all_ids
WHERE customer_unique_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL

-- uses: fact_order_items
SELECT order_id, order_item_id, product_id, seller_id,
    customer_id, order_status, order_purchase_timestamp
FROM fact_order_items

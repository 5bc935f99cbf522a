-- uses: order_items_clean, dim_products
SELECT product_id, order_id, order_item_id, seller_id, p.* EXCLUDE (product_id)
FROM order_items_clean LEFT JOIN dim_products p USING (product_id)

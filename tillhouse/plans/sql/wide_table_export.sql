-- uses: sales_in_cents, dim_products, dim_sellers, fact_orders_all_ids
SELECT nullif(order_id, '') AS order_id,
    order_item_id,
    nullif(product_id, '') AS product_id,
    nullif(seller_id, '') AS seller_id,
    price_cents,
    freight_cents,
    nullif(product_category_name_english, '') AS product_category_name_english,
    nullif(seller_city, '') AS seller_city,
    nullif(seller_state, '') AS seller_state,
    nullif(order_status, '') AS order_status,
    order_purchase_timestamp,
    nullif(customer_unique_id, '') AS customer_unique_id,
    nullif(customer_city, '') AS customer_city,
    nullif(customer_state, '') AS customer_state,
    nullif(payment_types, '') AS payment_types,
    max_installments, review_score, delivery_days, is_late_delivery
FROM sales_in_cents
LEFT JOIN dim_products USING (product_id)
LEFT JOIN dim_sellers USING (seller_id)
LEFT JOIN fact_orders_all_ids USING (order_id)

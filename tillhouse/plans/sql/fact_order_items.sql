-- uses: order_items_clean, measured_orders, dim_products, dim_sellers
SELECT seller_id, product_id, order_id, l.* EXCLUDE (seller_id, product_id, order_id),
    customer_id, order_status, order_purchase_timestamp,
    p.* EXCLUDE (product_id),
    seller_city, seller_state, geolocation_lat, geolocation_lng,
    purchase_year, purchase_month
FROM order_items_clean l
LEFT JOIN measured_orders USING (order_id)
LEFT JOIN dim_products p USING (product_id)
LEFT JOIN dim_sellers USING (seller_id)

-- uses: fact_order_items
SELECT seller_id, order_id, order_item_id, product_id,
    seller_city, seller_state, geolocation_lat, geolocation_lng
FROM fact_order_items

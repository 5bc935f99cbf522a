SELECT seller_id, order_id, NULL::VARCHAR AS order_status, order_purchase_timestamp,
    customer_zip_code_prefix, product_id, product_photos_qty, product_weight_g, product_length_cm,
    geolocation_lat, geolocation_lng, price, freight_value, NULL::VARCHAR AS payment_type,
    payment_installments, review_score, review_comment_message
FROM submissions

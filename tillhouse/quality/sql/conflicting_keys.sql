SELECT 'raw_orders' AS table_name, order_id AS key_value,
    count(*) AS row_count, count(DISTINCT t) AS versions,
    concat_ws(',',
        CASE WHEN count(DISTINCT [customer_id]) > 1 THEN 'customer_id' END,
        CASE WHEN count(DISTINCT [order_status]) > 1 THEN 'order_status' END,
        CASE WHEN count(DISTINCT [order_purchase_timestamp]) > 1
            THEN 'order_purchase_timestamp' END,
        CASE WHEN count(DISTINCT [order_approved_at]) > 1 THEN 'order_approved_at' END,
        CASE WHEN count(DISTINCT [order_delivered_carrier_date]) > 1
            THEN 'order_delivered_carrier_date' END,
        CASE WHEN count(DISTINCT [order_delivered_customer_date]) > 1
            THEN 'order_delivered_customer_date' END,
        CASE WHEN count(DISTINCT [order_estimated_delivery_date]) > 1
            THEN 'order_estimated_delivery_date' END
    ) AS differing_columns
FROM raw_orders t WHERE order_id IS NOT NULL GROUP BY order_id HAVING versions > 1
UNION ALL
SELECT 'raw_customers' AS table_name, customer_id AS key_value,
    count(*) AS row_count, count(DISTINCT t) AS versions,
    concat_ws(',',
        CASE WHEN count(DISTINCT [customer_unique_id]) > 1 THEN 'customer_unique_id' END,
        CASE WHEN count(DISTINCT [customer_zip_code_prefix]) > 1
            THEN 'customer_zip_code_prefix' END,
        CASE WHEN count(DISTINCT [customer_city]) > 1 THEN 'customer_city' END,
        CASE WHEN count(DISTINCT [customer_state]) > 1 THEN 'customer_state' END
    ) AS differing_columns
FROM raw_customers t WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING versions > 1
UNION ALL
SELECT 'raw_products' AS table_name, product_id AS key_value,
    count(*) AS row_count, count(DISTINCT t) AS versions,
    concat_ws(',',
        CASE WHEN count(DISTINCT [product_category_name]) > 1 THEN 'product_category_name' END,
        CASE WHEN count(DISTINCT [product_name_length]) > 1 THEN 'product_name_length' END,
        CASE WHEN count(DISTINCT [product_description_length]) > 1
            THEN 'product_description_length' END,
        CASE WHEN count(DISTINCT [product_photos_qty]) > 1 THEN 'product_photos_qty' END,
        CASE WHEN count(DISTINCT [product_weight_g]) > 1 THEN 'product_weight_g' END,
        CASE WHEN count(DISTINCT [product_length_cm]) > 1 THEN 'product_length_cm' END,
        CASE WHEN count(DISTINCT [product_height_cm]) > 1 THEN 'product_height_cm' END,
        CASE WHEN count(DISTINCT [product_width_cm]) > 1 THEN 'product_width_cm' END
    ) AS differing_columns
FROM raw_products t WHERE product_id IS NOT NULL GROUP BY product_id HAVING versions > 1
UNION ALL
SELECT 'raw_sellers' AS table_name, seller_id AS key_value,
    count(*) AS row_count, count(DISTINCT t) AS versions,
    concat_ws(',',
        CASE WHEN count(DISTINCT [seller_zip_code_prefix]) > 1 THEN 'seller_zip_code_prefix' END,
        CASE WHEN count(DISTINCT [seller_city]) > 1 THEN 'seller_city' END,
        CASE WHEN count(DISTINCT [seller_state]) > 1 THEN 'seller_state' END
    ) AS differing_columns
FROM raw_sellers t WHERE seller_id IS NOT NULL GROUP BY seller_id HAVING versions > 1

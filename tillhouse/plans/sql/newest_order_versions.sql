-- uses: distinct_order_versions
SELECT * REPLACE (
    CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
        AND order_purchase_timestamp >= '0001'
        THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END
        AS order_purchase_timestamp,
    CASE WHEN regexp_full_match(order_delivered_customer_date, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
        AND order_delivered_customer_date >= '0001'
        THEN try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') END
        AS order_delivered_customer_date,
    CASE WHEN regexp_full_match(order_estimated_delivery_date, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
        AND order_estimated_delivery_date >= '0001'
        THEN try_strptime(order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S') END
        AS order_estimated_delivery_date)
FROM distinct_order_versions
QUALIFY exported_at = max(exported_at) OVER (PARTITION BY order_id)

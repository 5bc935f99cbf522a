-- uses: orders_clean
SELECT order_id, order_status,
    order_purchase_timestamp AS purchased,
    CASE WHEN regexp_full_match(order_approved_at, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
        AND order_approved_at >= '0001'
        THEN try_strptime(order_approved_at, '%Y-%m-%d %H:%M:%S') END AS approved,
    CASE WHEN regexp_full_match(order_delivered_carrier_date, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
        AND order_delivered_carrier_date >= '0001'
        THEN try_strptime(order_delivered_carrier_date, '%Y-%m-%d %H:%M:%S') END AS handed_over,
    order_delivered_customer_date AS delivered,
    order_estimated_delivery_date AS promised
FROM orders_clean

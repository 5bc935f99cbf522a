-- uses: newest_order_versions, distinct_order_versions
SELECT order_id, customer_id, order_status,
    order_delivered_customer_date > order_estimated_delivery_date AS is_late_delivery,
    (SELECT min(exported_at) FROM distinct_order_versions v WHERE v.order_id = newest.order_id)
        AS first_exported_at,
    exported_at AS last_exported_at
FROM newest_order_versions newest

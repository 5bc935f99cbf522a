-- uses: fact_order_items, orders_upsert
SELECT l.* REPLACE (
    o.customer_id AS customer_id,
    o.order_status AS order_status,
    o.order_purchase_timestamp AS order_purchase_timestamp,
    year(o.order_purchase_timestamp)::INT AS purchase_year,
    month(o.order_purchase_timestamp)::INT AS purchase_month)
FROM fact_order_items l LEFT JOIN orders_upsert o USING (order_id)

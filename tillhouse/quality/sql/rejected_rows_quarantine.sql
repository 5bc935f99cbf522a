-- uses: orders_clean, dim_customers
WITH counts (table_name, rows_in, with_ids, per_key, per_person) AS (
    SELECT 'raw_orders', count(*), count(order_id || customer_id),
        (SELECT count(*) FROM orders_clean), NULL FROM raw_orders
    UNION ALL
    SELECT 'raw_customers', count(*), count(customer_id), count(DISTINCT customer_id),
        (SELECT count(*) FROM dim_customers) FROM raw_customers
    UNION ALL
    SELECT 'raw_order_items', count(*), count(order_id || product_id || seller_id),
        NULL, NULL FROM raw_order_items
    UNION ALL
    SELECT 'raw_products', count(*), count(product_id),
        count(DISTINCT product_id), NULL FROM raw_products
    UNION ALL
    SELECT 'raw_payments', count(*), count(order_id),
        NULL, NULL FROM raw_payments
    UNION ALL
    SELECT 'raw_reviews', count(*), count(review_id || order_id),
        NULL, NULL FROM raw_reviews
    UNION ALL
    SELECT 'raw_sellers', count(*), count(seller_id),
        count(DISTINCT seller_id), NULL FROM raw_sellers
    UNION ALL
    SELECT 'raw_geolocation', count(*), count(geolocation_zip_code_prefix),
        count(DISTINCT geolocation_zip_code_prefix), NULL FROM raw_geolocation
)
SELECT table_name, rows_in,
    rows_in - with_ids AS missing_key,
    coalesce(with_ids - per_key, 0) AS repeated_key,
    coalesce(per_key - per_person, 0) AS repeated_person,
    coalesce(per_person, per_key, with_ids) AS rows_kept
FROM counts

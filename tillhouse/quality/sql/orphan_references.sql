WITH links (child_table, child_column, parent_table, child_rows, pointers, orphans) AS (
    SELECT 'raw_orders', 'customer_id', 'raw_customers',
        count(*), count(customer_id),
        list(customer_id::VARCHAR) FILTER (
            customer_id IS NOT NULL AND NOT EXISTS (
                FROM raw_customers p
                WHERE p.customer_id = c.customer_id))
    FROM raw_orders c
    UNION ALL
    SELECT 'raw_order_items', 'order_id', 'raw_orders',
        count(*), count(order_id),
        list(order_id::VARCHAR) FILTER (
            order_id IS NOT NULL AND NOT EXISTS (
                FROM raw_orders p
                WHERE p.order_id = c.order_id))
    FROM raw_order_items c
    UNION ALL
    SELECT 'raw_payments', 'order_id', 'raw_orders',
        count(*), count(order_id),
        list(order_id::VARCHAR) FILTER (
            order_id IS NOT NULL AND NOT EXISTS (
                FROM raw_orders p
                WHERE p.order_id = c.order_id))
    FROM raw_payments c
    UNION ALL
    SELECT 'raw_reviews', 'order_id', 'raw_orders',
        count(*), count(order_id),
        list(order_id::VARCHAR) FILTER (
            order_id IS NOT NULL AND NOT EXISTS (
                FROM raw_orders p
                WHERE p.order_id = c.order_id))
    FROM raw_reviews c
    UNION ALL
    SELECT 'raw_order_items', 'product_id', 'raw_products',
        count(*), count(product_id),
        list(product_id::VARCHAR) FILTER (
            product_id IS NOT NULL AND NOT EXISTS (
                FROM raw_products p
                WHERE p.product_id = c.product_id))
    FROM raw_order_items c
    UNION ALL
    SELECT 'raw_order_items', 'seller_id', 'raw_sellers',
        count(*), count(seller_id),
        list(seller_id::VARCHAR) FILTER (
            seller_id IS NOT NULL AND NOT EXISTS (
                FROM raw_sellers p
                WHERE p.seller_id = c.seller_id))
    FROM raw_order_items c
    UNION ALL
    SELECT 'raw_products', 'product_category_name', 'raw_category_translation',
        count(*), count(product_category_name),
        list(product_category_name::VARCHAR) FILTER (
            product_category_name IS NOT NULL AND NOT EXISTS (
                FROM raw_category_translation p
                WHERE p.product_category_name = c.product_category_name))
    FROM raw_products c
    UNION ALL
    SELECT 'raw_customers', 'customer_zip_code_prefix', 'raw_geolocation',
        count(*), count(customer_zip_code_prefix),
        list(customer_zip_code_prefix::VARCHAR) FILTER (
            customer_zip_code_prefix IS NOT NULL AND NOT EXISTS (
                FROM raw_geolocation p
                WHERE p.geolocation_zip_code_prefix = c.customer_zip_code_prefix))
    FROM raw_customers c
    UNION ALL
    SELECT 'raw_sellers', 'seller_zip_code_prefix', 'raw_geolocation',
        count(*), count(seller_zip_code_prefix),
        list(seller_zip_code_prefix::VARCHAR) FILTER (
            seller_zip_code_prefix IS NOT NULL AND NOT EXISTS (
                FROM raw_geolocation p
                WHERE p.geolocation_zip_code_prefix = c.seller_zip_code_prefix))
    FROM raw_sellers c
)
SELECT child_table, child_column, parent_table, child_rows,
    child_rows - pointers AS null_rows,
    coalesce(len(orphans), 0) AS orphan_rows,
    coalesce(len(list_distinct(orphans)), 0) AS orphan_keys
FROM links

-- uses: order_items_clean, orders_clean, intake_order_lines
WITH loaded AS (
    SELECT 1 AS load_no, product_id, seller_id, customer_id
    FROM order_items_clean LEFT JOIN orders_clean USING (order_id)
    UNION ALL
    SELECT 2, product_id, seller_id, NULL FROM intake_order_lines
), mentions AS (
    SELECT unnest(['product', 'seller', 'customer']) AS dimension,
        unnest([product_id, seller_id, customer_id]) AS member_id,
        load_no, false AS describes, 1 AS lines
    FROM loaded
    UNION ALL SELECT 'product', product_id, 1, true, 0 FROM raw_products
    UNION ALL SELECT 'seller', seller_id, 1, true, 0 FROM raw_sellers
    UNION ALL SELECT 'customer', customer_id, 1, true, 0 FROM raw_customers
    UNION ALL SELECT unnest(['product', 'seller', 'customer']), NULL, 1, false, 0
), members AS (
    SELECT dimension, member_id, min(load_no) AS first_load,
        member_id IS NULL OR NOT bool_or(describes) AS is_placeholder,
        sum(lines)::BIGINT AS line_count
    FROM mentions
    GROUP BY dimension, member_id
)
SELECT dimension,
    row_number() OVER (PARTITION BY dimension ORDER BY first_load, member_id NULLS FIRST) - 1
        AS member_key,
    member_id, first_load, is_placeholder, line_count
FROM members

-- uses: orders_clean, orders_upsert, order_items_clean, dim_customers, dim_products, dim_sellers
-- The other columns of a fact follow from those compared here, alike in both releases.
WITH released AS (
    SELECT *, coalesce(strftime(order_purchase_timestamp, '%Y-%m'), 'unknown') AS period
    FROM (
        SELECT *, 1 AS release_no FROM orders_clean
        UNION ALL
        SELECT * EXCLUDE (exported_at, outcome), 2 FROM orders_upsert
    )
), order_copies AS (
    SELECT * EXCLUDE (release_no), count_if(release_no = 1) AS a, count_if(release_no = 2) AS b
    FROM released SEMI JOIN dim_customers USING (customer_id)
    GROUP BY ALL
), line_copies AS (
    SELECT order_id, customer_id, order_status, order_purchase_timestamp, period,
        count_if(release_no = 1) AS a, count_if(release_no = 2) AS b
    FROM (SELECT order_id, unnest([1, 2]) AS release_no FROM order_items_clean)
    LEFT JOIN released USING (order_id, release_no)
    GROUP BY ALL
), copies AS (
    SELECT 'fact_orders' AS table_name, period, a, b FROM order_copies
    UNION ALL SELECT 'fact_order_items', coalesce(period, 'unknown'), a, b FROM line_copies
    UNION ALL SELECT 'dim_customers', 'all', 1, 1 FROM dim_customers
    UNION ALL SELECT 'dim_products', 'all', 1, 1 FROM dim_products
    UNION ALL SELECT 'dim_sellers', 'all', 1, 1 FROM dim_sellers
)
SELECT table_name, period,
    sum(least(a, b))::BIGINT AS rows_kept,
    sum(a - least(a, b))::BIGINT AS rows_removed,
    sum(b - least(a, b))::BIGINT AS rows_added
FROM copies
GROUP BY ALL

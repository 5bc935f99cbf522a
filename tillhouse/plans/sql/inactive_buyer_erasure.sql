-- uses: customer_identity_clusters, orders_upsert
WITH owned AS (
    SELECT * FROM orders_upsert JOIN customer_identity_clusters USING (customer_id)
), addresses AS (
    SELECT cluster_id, count(*) AS customer_rows,
        count(customer_zip_code_prefix) + count(customer_city) AS address_cells
    FROM raw_customers JOIN customer_identity_clusters USING (customer_id)
    GROUP BY ALL
), texts AS (
    SELECT cluster_id, count(*) AS reviews,
        count(review_comment_title) + count(review_comment_message) AS text_cells
    FROM raw_reviews JOIN owned USING (order_id)
    GROUP BY ALL
), activity AS (
    SELECT cluster_id, max(order_purchase_timestamp) AS last_purchase FROM owned GROUP BY ALL
)
SELECT cluster_id, last_purchase,
    coalesce(last_purchase < '2023-01-01', false) AS is_erased,
    address_cells + coalesce(text_cells, 0) AS cells_before,
    customer_rows,
    coalesce(reviews, 0) AS review_rows,
    if(is_erased, 0, cells_before) AS cells_after
FROM addresses LEFT JOIN texts USING (cluster_id) LEFT JOIN activity USING (cluster_id)

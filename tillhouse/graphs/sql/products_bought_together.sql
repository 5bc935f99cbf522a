-- uses: order_items_clean
WITH baskets AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS orders
    FROM (SELECT DISTINCT order_id, product_id FROM order_items_clean)
)
SELECT a.product_id AS product_a, b.product_id AS product_b,
    count(*) AS orders_both, a.orders AS orders_a, b.orders AS orders_b,
    orders_both / orders_a AS confidence_a_to_b,
    orders_both / orders_b AS confidence_b_to_a,
    orders_both * (SELECT count(DISTINCT order_id) FROM baskets) / (orders_a * orders_b) AS lift
FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.orders, b.orders
HAVING count(*) >= 2

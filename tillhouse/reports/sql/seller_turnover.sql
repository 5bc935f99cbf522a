-- uses: order_items_clean, orders_clean
WITH active AS (
    SELECT DISTINCT seller_id, date_trunc('month', order_purchase_timestamp)::DATE AS sales_month
    FROM order_items_clean JOIN orders_clean USING (order_id)
    WHERE sales_month IS NOT NULL
), due_back AS (
    SELECT seller_id, (sales_month + INTERVAL 1 MONTH)::DATE AS sales_month FROM active
), firsts AS (
    SELECT seller_id, min(sales_month) AS sales_month FROM active GROUP BY seller_id
)
SELECT sales_month, count(active.seller_id) AS active_sellers,
    count(firsts.seller_id) AS new_sellers,
    count(*) FILTER (active.seller_id = due_back.seller_id) AS retained_sellers,
    active_sellers - new_sellers - retained_sellers AS returned_sellers,
    count(due_back.seller_id) - retained_sellers AS lapsed_sellers
FROM active
LEFT JOIN firsts USING (seller_id, sales_month)
FULL JOIN due_back USING (seller_id, sales_month)
WHERE sales_month <= (SELECT max(sales_month) FROM active)
GROUP BY sales_month

-- uses: sales_in_cents, fact_orders_all_ids, dim_sellers
WITH shipped AS (
    SELECT order_id, seller_id, sum(freight_cents) AS freight FROM sales_in_cents GROUP BY ALL
)
SELECT coalesce(upper(trim(seller_state, ' ')), 'unknown') AS seller_state,
    coalesce(customer_state, 'unknown') AS customer_state,
    count(*) AS shipments,
    coalesce(sum(freight), 0)::BIGINT AS freight_cents,
    avg(delivery_days) AS mean_delivery_days,
    avg(is_late_delivery::INT) AS late_rate
FROM shipped JOIN fact_orders_all_ids USING (order_id) LEFT JOIN dim_sellers USING (seller_id)
GROUP BY 1, 2

-- uses: fact_orders_all_ids
WITH waits AS (
    SELECT coalesce(customer_state, 'unknown') AS customer_state, delivery_days,
        coalesce(
            delivery_days,
            max(order_purchase_timestamp::DATE) OVER () - order_purchase_timestamp::DATE
        )::INT AS days
    FROM fact_orders_all_ids
    WHERE order_purchase_timestamp IS NOT NULL
        AND coalesce(order_status, '') NOT IN ('canceled', 'unavailable')
        AND coalesce(delivery_days >= 0, order_status IS DISTINCT FROM 'delivered')
), steps AS (
    SELECT customer_state, days,
        (
            SELECT count(*) FROM waits longer
            WHERE longer.customer_state = w.customer_state AND longer.days >= w.days
        ) AS waiting,
        count(*) AS delivered
    FROM waits w
    WHERE delivery_days IS NOT NULL
    GROUP BY customer_state, days
)
SELECT *,
    1 - product(1 - delivered / waiting) OVER (PARTITION BY customer_state ORDER BY days)
        AS delivered_share
FROM steps

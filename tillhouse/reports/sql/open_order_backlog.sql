-- uses: fact_orders_all_ids
WITH live AS (
    SELECT coalesce(customer_state, 'unknown') AS customer_state,
        order_purchase_timestamp::DATE AS purchased,
        order_delivered_customer_date::DATE AS delivered,
        order_estimated_delivery_date::DATE AS promised
    FROM fact_orders_all_ids
    WHERE order_purchase_timestamp IS NOT NULL
        AND coalesce(order_status, '') NOT IN ('canceled', 'unavailable')
), calendar AS (
    SELECT unnest(generate_series(min(purchased), max(purchased), INTERVAL 1 DAY))::DATE
        AS backlog_date
    FROM live
)
SELECT customer_state, backlog_date,
    count(*) AS open_orders,
    count(*) FILTER (promised < backlog_date) AS overdue_orders
FROM live JOIN calendar
    ON purchased <= backlog_date AND coalesce(delivered, DATE 'infinity') > backlog_date
GROUP BY ALL

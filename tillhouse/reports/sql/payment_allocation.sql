-- uses: sales_in_cents, cents_paid
WITH shipments AS (
    SELECT order_id, seller_id,
        sum(coalesce(price_cents, 0) + coalesce(freight_cents, 0))::BIGINT AS due_cents
    FROM sales_in_cents
    GROUP BY ALL
), weighed AS (
    SELECT *,
        if(max(due_cents) OVER (PARTITION BY order_id) > 0, greatest(due_cents, 0), 1) AS weight
    FROM shipments
), running AS (
    SELECT *,
        coalesce(paid_cents, 0) * sum(weight) OVER (PARTITION BY order_id ORDER BY seller_id)
            // sum(weight) OVER (PARTITION BY order_id) AS paid_so_far
    FROM weighed LEFT JOIN cents_paid USING (order_id)
)
SELECT order_id, seller_id, due_cents,
    (paid_so_far - lag(paid_so_far, 1, 0) OVER (PARTITION BY order_id ORDER BY seller_id))::BIGINT
        AS paid_cents
FROM running
UNION ALL
SELECT order_id, NULL, 0, paid_cents FROM cents_paid ANTI JOIN shipments USING (order_id)

-- uses: person_orders, cents_paid
WITH persons AS (
    SELECT customer_unique_id,
        (max(max(purchase_date)) OVER () - max(purchase_date))::INT AS recency_days,
        count(*) AS order_count,
        coalesce(sum(paid_cents), 0)::BIGINT AS paid_cents,
        count(*) OVER () AS n
    FROM person_orders LEFT JOIN cents_paid USING (order_id)
    GROUP BY customer_unique_id
)
SELECT * EXCLUDE (n),
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // n)::INT AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // n)::INT AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY paid_cents) - 1) // n)::INT AS money_score
FROM persons

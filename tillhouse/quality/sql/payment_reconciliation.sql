-- uses: sales_in_cents, cents_paid
WITH due AS (
    SELECT order_id,
        sum(coalesce(price_cents, 0) + coalesce(freight_cents, 0))::BIGINT AS cents,
        bool_or(price_cents IS NULL OR freight_cents IS NULL) AS has_unreadable_line
    FROM sales_in_cents
    GROUP BY order_id
)
SELECT order_id,
    coalesce(due.cents, 0) AS due_cents,
    coalesce(paid.paid_cents, 0) AS paid_cents,
    coalesce(paid.paid_cents, 0) - due_cents AS difference_cents,
    CASE
        WHEN due.cents IS NULL THEN 'no_lines'
        WHEN paid.paid_cents IS NULL THEN 'no_payment'
        WHEN has_unreadable_line OR has_unreadable_payment THEN 'incomplete'
        WHEN difference_cents > 0 THEN 'overpaid'
        WHEN difference_cents < 0 THEN 'underpaid'
        ELSE 'settled'
    END AS outcome
FROM due FULL JOIN cents_paid paid USING (order_id)

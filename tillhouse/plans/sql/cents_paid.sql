-- uses: cast_money
SELECT order_id,
    coalesce(sum(TRY_CAST(round(amount * 100) AS BIGINT)), 0)::BIGINT AS paid_cents,
    bool_or(amount IS NULL) AS has_unreadable_payment
FROM cast_money
WHERE order_id IS NOT NULL
GROUP BY order_id

SELECT order_id, payment_value,
    (CASE WHEN regexp_full_match(payment_value, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
        AND isfinite(TRY_CAST(payment_value AS FLOAT))
        THEN TRY_CAST(payment_value AS FLOAT) END)::DOUBLE AS amount
FROM raw_payments

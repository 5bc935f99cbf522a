-- uses: order_items_clean
SELECT *,
    TRY_CAST(round(price * 100) AS BIGINT) AS price_cents,
    TRY_CAST(round(freight_value * 100) AS BIGINT) AS freight_cents
FROM order_items_clean

-- uses: sales_in_cents, orders_clean, coerce_by_name
WITH sold AS (
    SELECT product_id, order_purchase_timestamp::DATE AS last_sold, min(price_cents) AS last_cents
    FROM sales_in_cents JOIN orders_clean USING (order_id)
    WHERE price_cents > 0 AND last_sold IS NOT NULL
    GROUP BY ALL
), entered AS (
    SELECT submission_id, s.product_id, submitted_at::DATE AS entered_on,
        typed.price AS entered_price, round(typed.price * 100) AS entered_cents
    FROM submissions s JOIN coerce_by_name typed USING (submission_id)
)
SELECT submission_id, entered.product_id, entered_price, last_sold, last_cents
FROM entered ASOF JOIN sold ON entered.product_id = sold.product_id AND entered_on >= last_sold
WHERE entered_cents > 3 * last_cents OR 3 * entered_cents < last_cents

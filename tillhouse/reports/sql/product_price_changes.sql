-- uses: sales_in_cents, order_timelines
WITH day_prices AS (
    SELECT seller_id, product_id, purchased::DATE AS change_date, min(price_cents) AS price_cents
    FROM sales_in_cents JOIN order_timelines USING (order_id)
    WHERE price_cents > 0 AND purchased IS NOT NULL
    GROUP BY ALL
)
SELECT seller_id, product_id, change_date,
    lag(change_date) OVER w AS previous_date,
    lag(price_cents) OVER w AS previous_cents,
    price_cents,
    price_cents / previous_cents AS price_ratio
FROM day_prices
WINDOW w AS (PARTITION BY seller_id, product_id ORDER BY change_date)
QUALIFY price_cents != previous_cents

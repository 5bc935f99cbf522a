-- uses: categorized_sales, order_timelines
WITH sold AS (
    SELECT category, seller_id, product_id, date_trunc('month', purchased)::DATE AS month_start,
        count(*) AS q, sum(price_cents) AS r
    FROM categorized_sales JOIN order_timelines USING (order_id)
    WHERE price_cents IS NOT NULL AND purchased IS NOT NULL
    GROUP BY ALL
), earlier AS (
    SELECT category, seller_id, product_id, (month_start + INTERVAL 1 MONTH)::DATE AS month_start,
        q AS q0, r AS r0
    FROM sold
), offers AS (
    SELECT *, sign((q - q0) * r0) * ((2 * abs((q - q0) * r0) + q0) // (2 * q0)) AS volume
    FROM sold FULL JOIN earlier USING (category, seller_id, product_id, month_start)
)
SELECT category, month_start,
    coalesce(sum(r0), 0)::BIGINT AS previous_cents,
    coalesce(sum(r) FILTER (q0 IS NULL), 0)::BIGINT AS gained_cents,
    coalesce(sum(r0) FILTER (q IS NULL), 0)::BIGINT AS lost_cents,
    coalesce(sum(volume), 0)::BIGINT AS volume_effect_cents,
    coalesce(sum(r - r0 - volume), 0)::BIGINT AS price_effect_cents,
    coalesce(sum(r), 0)::BIGINT AS revenue_cents
FROM offers
WHERE month_start <= (SELECT max(month_start) FROM sold)
GROUP BY ALL

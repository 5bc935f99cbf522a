-- uses: sales_in_cents
WITH totals AS (
    SELECT product_id, sum(price_cents)::BIGINT AS revenue_cents
    FROM sales_in_cents
    GROUP BY product_id
    HAVING revenue_cents > 0
), ranked AS (
    SELECT *, row_number() OVER w AS place,
        sum(revenue_cents) OVER w AS so_far, sum(revenue_cents) OVER () AS whole
    FROM totals
    WINDOW w AS (ORDER BY revenue_cents DESC, product_id)
)
SELECT product_id, revenue_cents, place, so_far / whole AS cumulative_share,
    CASE
        WHEN (so_far - revenue_cents) * 100 < whole * 80 THEN 'A'
        WHEN (so_far - revenue_cents) * 100 < whole * 95 THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM ranked

-- uses: categorized_sales
WITH totals AS (
    SELECT category, product_id, count(*) AS line_count,
        coalesce(sum(price_cents), 0)::BIGINT AS revenue_cents
    FROM categorized_sales
    GROUP BY ALL
)
SELECT category,
    (row_number() OVER (w ORDER BY revenue_cents DESC, product_id))::INT AS place,
    product_id, line_count, revenue_cents,
    revenue_cents / nullif(sum(revenue_cents) OVER w, 0) AS category_share
FROM totals
WINDOW w AS (PARTITION BY category)
QUALIFY place <= 10

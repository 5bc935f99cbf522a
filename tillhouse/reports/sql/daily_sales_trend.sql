-- uses: categorized_sales, order_timelines
WITH sold AS (
    SELECT category, purchased::DATE AS sale_date, count(*) AS lines, sum(price_cents) AS cents
    FROM categorized_sales JOIN order_timelines USING (order_id)
    GROUP BY ALL
), calendar AS (
    SELECT category,
        unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY))::DATE AS sale_date
    FROM sold
    GROUP BY category
)
SELECT category, sale_date,
    coalesce(lines, 0) AS line_count,
    coalesce(cents, 0)::BIGINT AS revenue_cents,
    coalesce(sum(cents) OVER (w ROWS 6 PRECEDING), 0)::BIGINT AS revenue_7d_cents,
    coalesce(sum(cents) OVER (w ROWS 27 PRECEDING), 0)::BIGINT AS revenue_28d_cents
FROM calendar LEFT JOIN sold USING (category, sale_date)
WINDOW w AS (PARTITION BY category ORDER BY sale_date)

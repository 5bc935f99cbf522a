-- uses: categorized_sales, order_timelines
SELECT coalesce(strftime(purchased, '%Y-%m'), 'unknown') AS period,
    english_category AS category,
    count(*) AS line_count,
    coalesce(sum(price_cents), 0)::BIGINT AS revenue_cents,
    coalesce(sum(freight_cents), 0)::BIGINT AS freight_cents
FROM categorized_sales LEFT JOIN order_timelines USING (order_id)
GROUP BY 1, 2

-- uses: categorized_sales, measured_orders, dim_sellers
WITH labelled AS (
    SELECT order_id, price_cents, freight_cents, english_category,
        coalesce(purchase_year::VARCHAR, 'unknown') AS year_text,
        coalesce(seller_state, 'unknown') AS state
    FROM categorized_sales
    LEFT JOIN measured_orders USING (order_id)
    LEFT JOIN dim_sellers USING (seller_id)
)
SELECT grouping(year_text, english_category, state)::INT AS total_level,
    coalesce(year_text, 'all') AS year_label,
    coalesce(english_category, 'all') AS category,
    coalesce(state, 'all') AS seller_state,
    count(*) AS line_count,
    count(DISTINCT order_id) AS order_count,
    coalesce(sum(price_cents), 0)::BIGINT AS revenue_cents,
    coalesce(sum(freight_cents), 0)::BIGINT AS freight_cents
FROM labelled
GROUP BY CUBE (year_text, english_category, state)
HAVING count(*) > 0

-- uses: sales_in_cents, measured_orders
WITH months AS (
    SELECT purchase_year, purchase_month,
        count(*) AS line_count,
        count(DISTINCT order_id) AS order_count,
        count(DISTINCT seller_id) AS seller_count,
        coalesce(sum(price_cents), 0)::BIGINT AS revenue_cents,
        coalesce(sum(freight_cents), 0)::BIGINT AS freight_cents,
        purchase_year * 12 + purchase_month AS month_no
    FROM sales_in_cents JOIN measured_orders USING (order_id)
    WHERE purchase_year IS NOT NULL
    GROUP BY purchase_year, purchase_month
)
SELECT m.* EXCLUDE (month_no),
    m.revenue_cents / nullif(last_month.revenue_cents, 0) AS ratio_to_last_month,
    m.revenue_cents / nullif(last_year.revenue_cents, 0) AS ratio_to_last_year
FROM months m
LEFT JOIN months last_month ON last_month.month_no = m.month_no - 1
LEFT JOIN months last_year ON last_year.month_no = m.month_no - 12

-- uses: sales_in_cents, fact_orders_all_ids, dim_products
WITH measured AS (
    SELECT purchase_year, purchase_month, order_purchase_timestamp < '2023-07-01' AS is_baseline,
        unnest(['price', 'freight_value', 'delivery_days', 'customer_state',
            'product_category_name']) AS measure,
        unnest([price_cents, freight_cents, delivery_days, NULL, NULL]) AS amount,
        unnest([NULL, NULL, NULL, customer_state, product_category_name]) AS word
    FROM sales_in_cents
    JOIN fact_orders_all_ids USING (order_id)
    LEFT JOIN dim_products USING (product_id)
    WHERE order_purchase_timestamp IS NOT NULL
), sides AS (
    SELECT * FROM measured WHERE NOT is_baseline
    UNION ALL
    SELECT m.*, is_baseline, measure, amount, word
    FROM (SELECT DISTINCT purchase_year, purchase_month FROM measured WHERE NOT is_baseline) m,
        measured
    WHERE is_baseline
), counted AS (
    SELECT purchase_year, purchase_month, measure, amount, word,
        count(*) FILTER (NOT is_baseline AND amount IS NULL AND word IS NULL) AS missing,
        count(coalesce(word, amount::VARCHAR)) FILTER (NOT is_baseline) AS own,
        count(coalesce(word, amount::VARCHAR)) FILTER (is_baseline) AS base
    FROM sides
    GROUP BY ALL
), shares AS (
    SELECT *,
        own / nullif(sum(own) OVER cell, 0) - base / nullif(sum(base) OVER cell, 0) AS gap,
        sum(own) OVER rising / nullif(sum(own) OVER cell, 0)
            - sum(base) OVER rising / nullif(sum(base) OVER cell, 0) AS running_gap
    FROM counted
    WINDOW cell AS (PARTITION BY purchase_year, purchase_month, measure),
        rising AS (PARTITION BY purchase_year, purchase_month, measure ORDER BY amount)
)
SELECT purchase_year, purchase_month, measure,
    sum(missing)::BIGINT AS null_count,
    sum(own)::BIGINT AS value_count,
    sum(base)::BIGINT AS baseline_count,
    if(measure IN ('customer_state', 'product_category_name'),
        sum(abs(gap)) / 2, max(abs(running_gap))) AS drift
FROM shares
GROUP BY purchase_year, purchase_month, measure

-- uses: sales_in_cents, order_timelines, review_summary
WITH shipped AS (SELECT seller_id, order_id, count(*) AS lines, sum(price_cents) AS cents,
    min(CASE WHEN regexp_full_match(shipping_limit_date, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
        AND shipping_limit_date >= '0001'
        THEN try_strptime(shipping_limit_date, '%Y-%m-%d %H:%M:%S') END) AS deadline
    FROM sales_in_cents
    GROUP BY ALL
)
SELECT seller_id,
    sum(lines)::BIGINT AS line_count,
    count(*) AS order_count,
    coalesce(sum(cents), 0)::BIGINT AS revenue_cents,
    rank() OVER (ORDER BY coalesce(sum(cents), 0) DESC) AS revenue_rank,
    count(*) FILTER (handed_over > deadline) AS missed_handovers,
    avg((delivered > promised)::INT) AS late_rate,
    avg(review_score) FILTER (review_score BETWEEN 1 AND 5) AS mean_review_score
FROM shipped LEFT JOIN order_timelines USING (order_id) LEFT JOIN review_summary USING (order_id)
GROUP BY seller_id

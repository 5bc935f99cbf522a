-- uses: scored_reviews
SELECT DISTINCT order_id, customer_id,
    CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
        AND order_purchase_timestamp >= '0001'
        THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END AS purchased_at,
    review_id,
    CASE WHEN regexp_full_match(review_answer_timestamp, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
        AND review_answer_timestamp >= '0001'
        THEN try_strptime(review_answer_timestamp, '%Y-%m-%d %H:%M:%S') END AS answered_at,
    score AS review_score
FROM raw_orders JOIN scored_reviews USING (order_id)
WHERE customer_id IS NOT NULL AND score IN (1, 2)
    AND answered_at BETWEEN purchased_at AND purchased_at + INTERVAL 30 DAY

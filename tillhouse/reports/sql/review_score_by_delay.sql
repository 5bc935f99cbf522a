-- uses: order_timelines, review_summary
SELECT (delivered::DATE - promised::DATE)::INT AS days_after_estimate,
    count(*) AS order_count,
    count(review_score) AS reviewed_orders,
    avg(review_score) AS mean_score,
    avg((review_score <= 2)::INT) AS low_share
FROM order_timelines
LEFT JOIN (FROM review_summary WHERE review_score BETWEEN 1 AND 5) USING (order_id)
WHERE delivered IS NOT NULL AND promised IS NOT NULL
GROUP BY 1

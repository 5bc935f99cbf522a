-- uses: blank_to_null, coerce_by_name
SELECT date_trunc('hour', submitted_at) AS hour_start,
    count(*) AS record_count,
    count(*) - count(typed.order_id || typed.product_id || typed.seller_id) AS missing_id_count,
    count(filled.price) - count(typed.price) AS bad_price_count,
    max(typed.price) AS max_price
FROM submissions
JOIN blank_to_null filled USING (submission_id)
JOIN coerce_by_name typed USING (submission_id)
GROUP BY 1

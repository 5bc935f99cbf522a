-- uses: orders_clean, review_summary
SELECT order_id, order_status, review_score, review_comment_title
FROM orders_clean LEFT JOIN review_summary USING (order_id)

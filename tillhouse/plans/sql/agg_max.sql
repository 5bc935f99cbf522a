-- uses: payment_summary, review_summary
SELECT order_id, max_installments, review_score
FROM payment_summary FULL JOIN review_summary USING (order_id)

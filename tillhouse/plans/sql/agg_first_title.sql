-- uses: review_summary
SELECT order_id, review_comment_title FROM review_summary

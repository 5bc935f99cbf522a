-- uses: scored_reviews
SELECT order_id,
    max(score) AS review_score,
    first(review_comment_title ORDER BY review_id, review_comment_title NULLS FIRST)
        AS review_comment_title
FROM scored_reviews
GROUP BY order_id

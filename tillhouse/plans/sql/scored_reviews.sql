SELECT *,
    CASE WHEN regexp_full_match(review_score, '\s*[+-]?\d+\s*')
        THEN TRY_CAST(review_score AS INTEGER) END AS score
FROM raw_reviews
WHERE review_id IS NOT NULL AND order_id IS NOT NULL

SELECT review_id, review_score,
    CASE WHEN regexp_full_match(review_score, '\s*[+-]?\d+\s*')
        THEN TRY_CAST(review_score AS INTEGER) END AS score
FROM raw_reviews

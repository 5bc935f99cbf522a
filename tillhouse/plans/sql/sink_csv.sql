-- uses: scored_reviews
SELECT nullif(COLUMNS('.*_id'), '') AS '\0',
    score AS review_score,
    nullif(COLUMNS('review_(comment|creation|answer).*'), '') AS '\0'
FROM scored_reviews

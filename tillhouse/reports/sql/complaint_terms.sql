-- uses: scored_reviews
WITH used AS (
    SELECT DISTINCT * FROM scored_reviews
    WHERE review_comment_message IS NOT NULL AND score BETWEEN 1 AND 5
), terms AS (
    SELECT score,
        unnest(list_distinct(regexp_extract_all(lower(review_comment_message), '\pL+'))) AS term
    FROM used
)
SELECT term,
    count(*) AS review_count,
    count(*) FILTER (score <= 2) AS low_count,
    avg(score) AS mean_score,
    low_count / review_count / (SELECT nullif(avg((score <= 2)::INT), 0) FROM used) AS low_lift
FROM terms
GROUP BY term
HAVING count(*) >= 5

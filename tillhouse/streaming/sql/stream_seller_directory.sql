WITH records AS (
    SELECT seller_id, seller_city, seller_state, submitted_at FROM submissions
    UNION ALL
    SELECT seller_id, seller_city, seller_state, NULL FROM merged_records
)
SELECT nullif(seller_id, '') AS seller_id,
    nullif(seller_city, '') AS seller_city,
    nullif(seller_state, '') AS seller_state,
    count(*) AS record_count,
    count(*) = count(submitted_at) AS is_new,
    min(submitted_at) AS first_submitted_at
FROM records
GROUP BY 1, 2, 3

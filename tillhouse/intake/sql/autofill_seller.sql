-- uses: blank_to_null
WITH known AS (
    SELECT seller_id, seller_city, seller_state FROM merged_records
    QUALIFY row_number() OVER (PARTITION BY seller_id ORDER BY seller_city, seller_state) = 1
)
SELECT submission_id, s.seller_id,
    if(known.seller_id IS NULL, s.seller_city, known.seller_city) AS seller_city,
    if(known.seller_id IS NULL, s.seller_state, known.seller_state) AS seller_state
FROM blank_to_null s LEFT JOIN known ON s.seller_id = known.seller_id

WITH ids (field, known_id) AS (
    SELECT 'seller_id', seller_id FROM raw_sellers
    UNION
    SELECT 'product_id', product_id FROM raw_products
), known AS (
    SELECT *, lower(regexp_replace(known_id, '[\s\v\x85\pZ]', '', 'g')) AS key
    FROM ids
    QUALIFY count(*) OVER (PARTITION BY field, key) = 1
), typed AS (
    SELECT submission_id, field, typed_id,
        lower(regexp_replace(typed_id, '[\s\v\x85\pZ]', '', 'g')) AS key
    FROM submissions UNPIVOT (typed_id FOR field IN (seller_id, product_id))
)
SELECT submission_id, field, typed_id, known_id
FROM typed JOIN known USING (field, key)
WHERE key != '' AND typed_id != known_id

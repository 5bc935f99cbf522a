-- uses: typed_submissions, dim_products, dim_sellers
WITH records AS (SELECT *,
    CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
        AND order_purchase_timestamp >= '0001'
        THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END AS purchased
    FROM typed_submissions
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND seller_id IS NOT NULL
)
SELECT submission_id, order_id, r.product_id, r.seller_id,
    price, freight_value, price + freight_value AS item_total,
    year(purchased)::INT AS purchase_year, month(purchased)::INT AS purchase_month,
    p.product_id IS NOT NULL AS known_product,
    s.seller_id IS NOT NULL AS known_seller,
    product_category_name_english,
    if(known_seller, s.seller_city, r.seller_city) AS seller_city,
    if(known_seller, s.seller_state, r.seller_state) AS seller_state
FROM records r
LEFT JOIN dim_products p ON r.product_id = p.product_id
LEFT JOIN dim_sellers s ON r.seller_id = s.seller_id

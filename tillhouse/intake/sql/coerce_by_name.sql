-- uses: blank_to_null
WITH numbers AS (SELECT submission_id,
    TRY_CAST(regexp_extract(customer_zip_code_prefix,
        '^[\s\pZ]*([+-]?\d+)[\s\pZ]*$', 1) AS BIGINT) AS customer_zip_code_prefix,
    TRY_CAST(regexp_extract(product_photos_qty,
        '^[\s\pZ]*([+-]?\d+)[\s\pZ]*$', 1) AS BIGINT) AS product_photos_qty,
    list_filter([TRY_CAST(regexp_extract(product_weight_g,
        '^[\s\pZ]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\pZ]*$', 1) AS DOUBLE)],
        lambda x: isfinite(x))[1] AS product_weight_g,
    list_filter([TRY_CAST(regexp_extract(product_length_cm,
        '^[\s\pZ]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\pZ]*$', 1) AS DOUBLE)],
        lambda x: isfinite(x))[1] AS product_length_cm,
    list_filter([TRY_CAST(regexp_extract(geolocation_lat,
        '^[\s\pZ]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\pZ]*$', 1) AS DOUBLE)],
        lambda x: isfinite(x))[1] AS geolocation_lat,
    list_filter([TRY_CAST(regexp_extract(geolocation_lng,
        '^[\s\pZ]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\pZ]*$', 1) AS DOUBLE)],
        lambda x: isfinite(x))[1] AS geolocation_lng,
    list_filter([TRY_CAST(regexp_extract(price,
        '^[\s\pZ]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\pZ]*$', 1) AS DOUBLE)],
        lambda x: isfinite(x))[1] AS price,
    list_filter([TRY_CAST(regexp_extract(freight_value,
        '^[\s\pZ]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\pZ]*$', 1) AS DOUBLE)],
        lambda x: isfinite(x))[1] AS freight_value,
    TRY_CAST(regexp_extract(payment_installments,
        '^[\s\pZ]*([+-]?\d+)[\s\pZ]*$', 1) AS BIGINT) AS payment_installments
    FROM blank_to_null
)
SELECT submission_id, order_id, NULL::VARCHAR AS order_status, order_purchase_timestamp,
    n.customer_zip_code_prefix, product_id, n.product_photos_qty, n.product_weight_g,
    n.product_length_cm, seller_id, seller_city, seller_state, n.geolocation_lat, n.geolocation_lng,
    n.price, n.freight_value, NULL::VARCHAR AS payment_type, n.payment_installments,
    review_score, review_comment_message,
    nullif(concat_ws('|',
        CASE WHEN n.customer_zip_code_prefix IS NULL
            THEN 'customer_zip_code_prefix=' || s.customer_zip_code_prefix END,
        CASE WHEN n.product_photos_qty IS NULL
            THEN 'product_photos_qty=' || s.product_photos_qty END,
        CASE WHEN n.product_weight_g IS NULL
            THEN 'product_weight_g=' || s.product_weight_g END,
        CASE WHEN n.product_length_cm IS NULL
            THEN 'product_length_cm=' || s.product_length_cm END,
        CASE WHEN n.geolocation_lat IS NULL
            THEN 'geolocation_lat=' || s.geolocation_lat END,
        CASE WHEN n.geolocation_lng IS NULL
            THEN 'geolocation_lng=' || s.geolocation_lng END,
        CASE WHEN n.price IS NULL
            THEN 'price=' || s.price END,
        CASE WHEN n.freight_value IS NULL
            THEN 'freight_value=' || s.freight_value END,
        CASE WHEN n.payment_installments IS NULL
            THEN 'payment_installments=' || s.payment_installments END
    ), '') AS kept_as_text
FROM blank_to_null s JOIN numbers n USING (submission_id)

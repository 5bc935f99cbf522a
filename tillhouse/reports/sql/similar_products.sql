-- uses: dim_products
WITH sized AS (
    SELECT product_id, product_category_name, product_weight_g::DOUBLE AS g,
        product_length_cm::DOUBLE AS l, product_height_cm::DOUBLE AS h,
        product_width_cm::DOUBLE AS w
    FROM dim_products
    WHERE g > 0 AND l > 0 AND h > 0 AND w > 0
), compared AS (
    SELECT a.product_id, b.product_id AS similar_product_id,
        greatest(a.g / b.g, b.g / a.g, a.l / b.l, b.l / a.l,
            a.h / b.h, b.h / a.h, a.w / b.w, b.w / a.w) AS size_ratio
    FROM sized a JOIN sized b USING (product_category_name)
    WHERE a.product_id != b.product_id
)
SELECT product_id,
    (row_number() OVER (PARTITION BY product_id ORDER BY size_ratio, similar_product_id))::INT
        AS place,
    similar_product_id, size_ratio
FROM compared
QUALIFY place <= 5

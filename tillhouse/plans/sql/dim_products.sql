SELECT product_category_name, p.* EXCLUDE (product_category_name), product_category_name_english
FROM raw_products p LEFT JOIN raw_category_translation USING (product_category_name)
WHERE product_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY product_id
    ORDER BY product_category_name, product_name_length, product_description_length,
        product_photos_qty, product_weight_g, product_length_cm, product_height_cm, product_width_cm
) = 1

-- uses: dim_products
SELECT product_id, product_category_name, product_category_name_english FROM dim_products

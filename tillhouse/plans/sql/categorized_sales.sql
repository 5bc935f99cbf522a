-- uses: sales_in_cents, dim_products
SELECT s.*,
    coalesce(product_category_name, 'unknown') AS category,
    coalesce(product_category_name_english, 'unknown') AS english_category
FROM sales_in_cents s LEFT JOIN dim_products USING (product_id)

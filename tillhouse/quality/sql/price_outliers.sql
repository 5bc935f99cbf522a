-- uses: sales_in_cents, dim_products
WITH priced AS (
    SELECT order_id, order_item_id, product_id, seller_id, product_category_name, price_cents
    FROM sales_in_cents JOIN dim_products USING (product_id)
    WHERE price_cents IS NOT NULL
), quartiles AS (
    SELECT product_category_name,
        list_sort(list(price_cents))[(count(*) + 3) // 4] AS q1_cents,
        list_sort(list(price_cents))[(3 * count(*) + 3) // 4] AS q3_cents
    FROM priced
    GROUP BY product_category_name
)
SELECT * FROM priced JOIN quartiles USING (product_category_name)
WHERE price_cents > q3_cents + 3 * (q3_cents - q1_cents)
    OR price_cents < q1_cents - 3 * (q3_cents - q1_cents)

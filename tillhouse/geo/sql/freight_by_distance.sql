-- uses: sales_in_cents, fact_orders_all_ids, accounts, dim_sellers, zip_centres
WITH shipped AS (
    SELECT price_cents, freight_cents, delivery_days,
        2 * 6371 * asin(sqrt(pow(sin(radians(b.centre_lat - a.centre_lat) / 2), 2)
            + cos(radians(a.centre_lat)) * cos(radians(b.centre_lat))
            * pow(sin(radians(b.centre_lng - a.centre_lng) / 2), 2))) AS km
    FROM sales_in_cents
    LEFT JOIN fact_orders_all_ids USING (order_id)
    LEFT JOIN accounts USING (customer_id)
    LEFT JOIN dim_sellers USING (seller_id)
    LEFT JOIN zip_centres a ON a.zip_code_prefix = seller_zip_code_prefix
    LEFT JOIN zip_centres b ON b.zip_code_prefix = customer_zip_code_prefix
)
SELECT coalesce(floor(km / 250) * 250, -1)::INT AS band_start_km,
    count(*) AS line_count,
    coalesce(sum(price_cents), 0)::BIGINT AS revenue_cents,
    coalesce(sum(freight_cents), 0)::BIGINT AS freight_cents,
    avg(freight_cents) AS mean_freight_cents,
    avg(delivery_days) AS mean_delivery_days
FROM shipped
GROUP BY 1

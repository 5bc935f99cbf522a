-- uses: dim_sellers, zip_centres
WITH located AS (
    SELECT * FROM dim_sellers JOIN zip_centres ON zip_code_prefix = seller_zip_code_prefix
), distances AS (
    SELECT a.zip_code_prefix AS customer_zip_code_prefix, seller_id,
        2 * 6371 * asin(sqrt(pow(sin(radians(b.centre_lat - a.centre_lat) / 2), 2)
            + cos(radians(a.centre_lat)) * cos(radians(b.centre_lat))
            * pow(sin(radians(b.centre_lng - a.centre_lng) / 2), 2))) AS km
    FROM zip_centres a LEFT JOIN located b ON true
    WHERE a.zip_code_prefix IN (SELECT customer_zip_code_prefix FROM raw_customers)
)
SELECT customer_zip_code_prefix,
    min(struct_pack(km, seller_id)).seller_id AS seller_id,
    min(km) AS distance_km,
    count(*) FILTER (km <= 50) AS sellers_within_50km
FROM distances
GROUP BY customer_zip_code_prefix

-- uses: zip_points
SELECT seller_zip_code_prefix, seller_id, seller_city, seller_state,
    geolocation_lat, geolocation_lng
FROM raw_sellers LEFT JOIN zip_points USING (seller_zip_code_prefix)
WHERE seller_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY seller_id ORDER BY seller_zip_code_prefix, seller_city, seller_state
) = 1

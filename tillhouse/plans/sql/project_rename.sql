SELECT geolocation_zip_code_prefix AS seller_zip_code_prefix, geolocation_lat, geolocation_lng
FROM raw_geolocation
WHERE geolocation_zip_code_prefix IS NOT NULL

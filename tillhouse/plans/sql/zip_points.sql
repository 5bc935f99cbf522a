-- uses: project_rename
SELECT * FROM project_rename
QUALIFY row_number() OVER (
    PARTITION BY seller_zip_code_prefix ORDER BY geolocation_lat, geolocation_lng
) = 1

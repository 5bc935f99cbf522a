-- uses: project_rename
WITH observed (zip_code_prefix, lat, lng) AS (
    SELECT DISTINCT * FROM project_rename
    WHERE geolocation_lat BETWEEN -90 AND 90 AND geolocation_lng BETWEEN -180 AND 180
), centred AS (
    SELECT *, median(lat) OVER w AS centre_lat, median(lng) OVER w AS centre_lng
    FROM observed
    WINDOW w AS (PARTITION BY zip_code_prefix)
)
SELECT zip_code_prefix, count(*) AS points, centre_lat, centre_lng,
    count(*) FILTER (
        2 * 6371 * asin(sqrt(pow(sin(radians(centre_lat - lat) / 2), 2)
            + cos(radians(lat)) * cos(radians(centre_lat))
            * pow(sin(radians(centre_lng - lng) / 2), 2))) > 50
    ) AS stray_points
FROM centred
GROUP BY ALL

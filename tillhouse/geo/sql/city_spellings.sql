WITH places (state, spelling) AS (
    SELECT customer_state, customer_city FROM raw_customers
    UNION ALL
    SELECT seller_state, seller_city FROM raw_sellers
    UNION ALL
    SELECT geolocation_state, geolocation_city FROM raw_geolocation
), used AS (
    SELECT upper(trim(state, ' ')) AS state, spelling, count(*) AS uses,
        trim(regexp_replace(lower(strip_accents(spelling)), '[^\pL\p{Nd}]+', ' ', 'g')) AS city_key
    FROM places
    WHERE state IS NOT NULL AND spelling IS NOT NULL
    GROUP BY 1, 2
)
SELECT *,
    first_value(spelling) OVER (PARTITION BY state, city_key ORDER BY uses DESC, spelling)
        AS standard_spelling
FROM used

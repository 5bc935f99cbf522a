-- uses: accounts, dim_sellers
WITH votes AS (
    SELECT geolocation_zip_code_prefix AS zip_code_prefix,
        upper(trim(geolocation_state, ' ')) AS zip_state, count(*) AS observations
    FROM raw_geolocation
    WHERE geolocation_state IS NOT NULL
    GROUP BY ALL
), states AS (
    SELECT *, observations / sum(observations) OVER (PARTITION BY zip_code_prefix) AS agreement
    FROM votes
), addresses (party, party_id, zip_code_prefix, given_state) AS (
    SELECT 'customer', customer_id, customer_zip_code_prefix, customer_state FROM accounts
    UNION ALL
    SELECT 'seller', seller_id, seller_zip_code_prefix, upper(trim(seller_state, ' '))
    FROM dim_sellers
)
SELECT addresses.*, zip_state, agreement
FROM addresses JOIN states USING (zip_code_prefix)
WHERE agreement > 0.5 AND given_state IS DISTINCT FROM zip_state

-- uses: dim_sellers
SELECT * EXCLUDE (seller_city, seller_state) FROM dim_sellers

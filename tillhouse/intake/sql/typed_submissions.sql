-- uses: coerce_by_name, autofill_seller
SELECT r.* REPLACE (f.seller_city AS seller_city, f.seller_state AS seller_state)
FROM coerce_by_name r JOIN autofill_seller f USING (submission_id)

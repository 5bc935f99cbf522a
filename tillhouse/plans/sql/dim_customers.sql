-- uses: accounts, dedup_customer_identity
SELECT * FROM accounts SEMI JOIN dedup_customer_identity USING (customer_id)

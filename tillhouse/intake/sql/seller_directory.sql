SELECT DISTINCT seller_id, seller_city, seller_state FROM merged_records

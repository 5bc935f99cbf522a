SELECT (row_number() OVER (ORDER BY min(line_no)))::INT AS choice_no,
    seller_id, seller_city, seller_state
FROM merged_records
GROUP BY seller_id, seller_city, seller_state
QUALIFY choice_no <= 50

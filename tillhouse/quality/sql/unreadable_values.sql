WITH cells (table_name, column_name, raw_value) AS (
    SELECT 'raw_orders', * FROM (UNPIVOT (
        SELECT order_purchase_timestamp, order_delivered_customer_date,
            order_estimated_delivery_date
        FROM raw_orders) ON *)
    UNION ALL
    SELECT 'raw_order_items', *
    FROM (UNPIVOT (SELECT price, freight_value FROM raw_order_items) ON *)
    UNION ALL
    SELECT 'raw_payments', 'payment_value', payment_value FROM raw_payments
    UNION ALL
    SELECT 'raw_reviews', 'review_score', review_score FROM raw_reviews
), readings AS (SELECT *,
    CASE WHEN regexp_full_match(raw_value, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
        AND raw_value >= '0001'
        THEN try_strptime(raw_value, '%Y-%m-%d %H:%M:%S') END AS as_time,
    CASE WHEN regexp_full_match(raw_value, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
        AND isfinite(TRY_CAST(raw_value AS FLOAT))
        THEN TRY_CAST(raw_value AS FLOAT) END AS as_money,
    CASE WHEN regexp_full_match(raw_value, '\s*[+-]?\d+\s*')
        THEN TRY_CAST(raw_value AS INTEGER) END AS as_score
    FROM cells
)
SELECT table_name, column_name, raw_value, count(*) AS occurrences
FROM readings
WHERE raw_value IS NOT NULL AND CASE table_name
    WHEN 'raw_orders' THEN as_time IS NULL
    WHEN 'raw_reviews' THEN as_score IS NULL
    ELSE as_money IS NULL END
GROUP BY ALL

-- uses: orders_clean, distinct_order_versions
WITH versions AS (
    SELECT order_id, order_status, exported_at FROM distinct_order_versions
    UNION ALL
    SELECT order_id, order_status, NULL FROM orders_clean
), changes AS (
    SELECT * FROM versions
    WINDOW w AS (PARTITION BY order_id ORDER BY exported_at NULLS FIRST)
    QUALIFY row_number() OVER w = 1 OR order_status IS DISTINCT FROM lag(order_status) OVER w
)
SELECT order_id, (row_number() OVER w)::INT AS period_no, order_status,
    exported_at AS valid_from, lead(exported_at) OVER w AS valid_to, valid_to IS NULL AS is_current
FROM changes
WINDOW w AS (PARTITION BY order_id ORDER BY exported_at NULLS FIRST)

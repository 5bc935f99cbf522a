WITH headers (table_name, column_name, column_type) AS (
    SELECT 'raw_orders', column_name, column_type
    FROM (DESCRIBE raw_orders)
    UNION ALL
    SELECT 'raw_customers', column_name, column_type
    FROM (DESCRIBE raw_customers)
    UNION ALL
    SELECT 'raw_order_items', column_name, column_type
    FROM (DESCRIBE raw_order_items)
    UNION ALL
    SELECT 'raw_products', column_name, column_type
    FROM (DESCRIBE raw_products)
    UNION ALL
    SELECT 'raw_payments', column_name, column_type
    FROM (DESCRIBE raw_payments)
    UNION ALL
    SELECT 'raw_reviews', column_name, column_type
    FROM (DESCRIBE raw_reviews)
    UNION ALL
    SELECT 'raw_sellers', column_name, column_type
    FROM (DESCRIBE raw_sellers)
    UNION ALL
    SELECT 'raw_geolocation', column_name, column_type
    FROM (DESCRIBE raw_geolocation)
    UNION ALL
    SELECT 'raw_category_translation', column_name, column_type
    FROM (DESCRIBE raw_category_translation)
), cells (table_name, column_name, cell) AS (
    SELECT 'raw_orders', * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_orders)
    UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_customers', * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_customers)
    UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_order_items', * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_order_items)
    UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_products', * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_products)
    UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_payments', * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_payments)
    UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_reviews', * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_reviews)
    UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_sellers', * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_sellers)
    UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_geolocation', * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_geolocation)
    UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_category_translation', * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_category_translation)
    UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
), counts AS (
    SELECT table_name, column_name,
        if(column_type = 'DOUBLE' AND cell = '-0.0', '0.0', cell) AS value, count(*) AS n
    FROM cells JOIN headers USING (table_name, column_name)
    GROUP BY ALL
)
SELECT table_name, column_name,
    coalesce(sum(n), 0)::BIGINT AS row_count,
    coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_count,
    count(value) AS distinct_count,
    coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count,
    (max(length(value)) FILTER (column_type = 'VARCHAR'))::INT AS max_length
FROM headers LEFT JOIN counts USING (table_name, column_name)
GROUP BY table_name, column_name

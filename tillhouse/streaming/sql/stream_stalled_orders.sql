-- uses: distinct_order_versions
SELECT order_id, exported_at AS silent_since, customer_id, order_status,
    lead(exported_at) OVER (PARTITION BY order_id ORDER BY exported_at) AS resumed_at
FROM distinct_order_versions
QUALIFY coalesce(order_status, '') NOT IN ('delivered', 'canceled', 'unavailable')
    AND coalesce(resumed_at, max(exported_at) OVER ()) > exported_at + INTERVAL 168 HOUR

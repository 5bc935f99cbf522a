-- uses: orders_clean, newest_order_versions, sales_in_cents
WITH compared AS (
    SELECT order_id,
        o.order_status IN ('canceled', 'unavailable') AS was_off,
        n.order_status IN ('canceled', 'unavailable') AS is_off,
        if(was_off, NULL, date_trunc('month', o.order_purchase_timestamp)::DATE) AS old_month,
        if(is_off, NULL, date_trunc('month', n.order_purchase_timestamp)::DATE) AS new_month,
        CASE
            WHEN o.order_id IS NULL THEN 'new_order'
            WHEN is_off THEN 'called_off'
            WHEN was_off THEN 'reinstated'
            ELSE 'redated'
        END AS cause
    FROM newest_order_versions n LEFT JOIN orders_clean o USING (order_id)
), postings AS (
    SELECT order_id, cause, unnest([old_month, new_month]) AS sales_month, unnest([-1, 1]) AS sign
    FROM compared
    WHERE old_month IS DISTINCT FROM new_month
)
SELECT sales_month, cause,
    count(DISTINCT order_id) FILTER (sign > 0) AS orders_added,
    count(DISTINCT order_id) FILTER (sign < 0) AS orders_removed,
    coalesce(sum(sign * price_cents), 0)::BIGINT AS revenue_change_cents
FROM postings LEFT JOIN sales_in_cents USING (order_id)
WHERE sales_month IS NOT NULL
GROUP BY ALL

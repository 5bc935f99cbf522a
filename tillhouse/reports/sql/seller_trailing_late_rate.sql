-- uses: order_items_clean, order_timelines
WITH shipped AS (
    SELECT DISTINCT order_id, seller_id, purchased, delivered, promised
    FROM order_items_clean JOIN order_timelines USING (order_id)
)
SELECT s.order_id, s.seller_id,
    count(past.order_id) AS prior_deliveries,
    count(*) FILTER (past.delivered > past.promised) AS prior_late,
    prior_late / nullif(prior_deliveries, 0) AS prior_late_rate
FROM shipped s LEFT JOIN shipped past
    ON past.seller_id = s.seller_id AND past.order_id != s.order_id AND past.promised IS NOT NULL
    AND past.delivered >= s.purchased - INTERVAL 90 DAY AND past.delivered < s.purchased
WHERE s.purchased IS NOT NULL
GROUP BY 1, 2

-- uses: order_timelines
WITH checked AS (
    SELECT order_id,
        approved < purchased AS approval_before_purchase,
        handed_over < approved AS handover_before_approval,
        delivered < handed_over AS delivery_before_handover,
        delivered < purchased AS delivery_before_purchase,
        promised::DATE < purchased::DATE AS estimate_before_purchase,
        order_status = 'delivered' AND delivered IS NULL AS delivered_without_time,
        coalesce(order_status, '') != 'delivered' AND delivered IS NOT NULL
            AS time_without_delivered
    FROM order_timelines
)
SELECT order_id, name AS rule FROM (UNPIVOT checked ON COLUMNS(* EXCLUDE (order_id))) WHERE value

-- uses: orders_clean, cast_money
WITH amounts AS (
    SELECT DISTINCT payment_value, TRY_CAST(round(amount * 100) AS BIGINT) AS cents FROM cast_money
), plans AS (
    SELECT date_trunc('month', order_purchase_timestamp) AS first_month, cents,
        greatest(payment_installments, 1) AS parts,
        parts <= date_diff('month', first_month, DATE '9999-12-01') + 1 AS can_be_dated
    FROM raw_payments JOIN amounts USING (payment_value) JOIN orders_clean USING (order_id)
    WHERE first_month IS NOT NULL AND cents IS NOT NULL
        AND coalesce(order_status, '') NOT IN ('canceled', 'unavailable')
), schedule AS (
    SELECT *, unnest(range(parts)) AS later FROM plans WHERE can_be_dated
)
SELECT (first_month + to_months(later))::DATE AS due_month, count(*) AS instalments,
    sum(cents // parts + if(later = 0, cents % parts, 0))::BIGINT AS due_cents,
    sum(if(later = 0, 0, cents // parts))::BIGINT AS deferred_cents
FROM schedule
GROUP BY due_month
UNION ALL
SELECT NULL, sum(parts)::BIGINT, sum(cents)::BIGINT, sum(cents // parts * (parts - 1))::BIGINT
FROM plans
WHERE NOT can_be_dated
HAVING count(*) > 0

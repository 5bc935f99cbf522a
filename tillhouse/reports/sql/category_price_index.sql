-- uses: categorized_sales, orders_clean
WITH RECURSIVE offers AS (
    SELECT category, seller_id, product_id,
        date_trunc('month', order_purchase_timestamp)::DATE AS sales_month,
        min(price_cents) AS price_cents
    FROM categorized_sales JOIN orders_clean USING (order_id)
    WHERE price_cents > 0 AND sales_month IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT this.category, this.sales_month, earlier.sales_month AS since,
        this.price_cents / earlier.price_cents AS ratio,
        this.price_cents >= 50 * earlier.price_cents
            OR earlier.price_cents >= 50 * this.price_cents AS is_wild
    FROM offers this ASOF LEFT JOIN offers earlier
        ON this.seller_id = earlier.seller_id AND this.product_id = earlier.product_id
        AND this.category = earlier.category AND this.sales_month > earlier.sales_month
), months AS (
    SELECT category, sales_month,
        row_number() OVER (PARTITION BY category ORDER BY sales_month) AS place,
        count(*) FILTER (NOT is_wild) AS matched_offers,
        count(*) FILTER (is_wild) AS excluded_offers,
        list({since: since, ratio: ratio}) FILTER (NOT is_wild) AS links
    FROM compared
    GROUP BY category, sales_month
), chain AS (
    SELECT category, place, [sales_month] AS dates, [100::DOUBLE] AS levels
    FROM months WHERE place = 1
    UNION ALL
    SELECT chain.category, months.place, list_append(dates, sales_month),
        list_append(levels, coalesce(
            exp(list_avg([ln(levels[list_position(dates, l.since)] * l.ratio) FOR l IN links])),
            levels[-1]))
    FROM chain JOIN months ON months.category = chain.category AND months.place = chain.place + 1
)
SELECT category, sales_month, matched_offers, excluded_offers,
    place > 1 AND matched_offers = 0 AS is_break, levels[-1] AS price_index
FROM months JOIN chain USING (category, place)

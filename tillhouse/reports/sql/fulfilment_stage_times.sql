-- uses: order_timelines
WITH durations AS (
    SELECT year(purchased)::INT AS purchase_year, month(purchased)::INT AS purchase_month,
        date_diff('second', purchased, approved) AS approval,
        date_diff('second', approved, handed_over) AS handling,
        date_diff('second', handed_over, delivered) AS transit,
        date_diff('second', purchased, delivered) AS total
    FROM order_timelines
    WHERE purchased IS NOT NULL
)
SELECT purchase_year, purchase_month, stage,
    count(*) AS order_count,
    avg(duration) AS mean_seconds,
    list_sort(list(duration))[(50 * count(*) + 99) // 100] AS p50_seconds,
    list_sort(list(duration))[(90 * count(*) + 99) // 100] AS p90_seconds,
    list_sort(list(duration))[(99 * count(*) + 99) // 100] AS p99_seconds
FROM (UNPIVOT durations ON approval, handling, transit, total INTO NAME stage VALUE duration)
WHERE duration >= 0
GROUP BY ALL

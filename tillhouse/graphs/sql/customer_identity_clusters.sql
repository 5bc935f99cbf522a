WITH RECURSIVE listed AS (
    SELECT DISTINCT customer_id, customer_unique_id FROM raw_customers WHERE customer_id IS NOT NULL
), linked AS (
    SELECT DISTINCT a.customer_id AS one, b.customer_id AS other
    FROM listed a JOIN listed b USING (customer_unique_id)
), reachable (customer_id, other) AS (
    SELECT customer_id, customer_id FROM listed
    UNION
    SELECT customer_id, linked.other FROM reachable JOIN linked ON linked.one = reachable.other
), members AS (
    SELECT customer_id, min(other) AS cluster_id FROM reachable GROUP BY customer_id
), clusters AS (
    SELECT cluster_id,
        count(DISTINCT customer_id) AS customer_ids,
        count(DISTINCT customer_unique_id) AS person_ids
    FROM members JOIN listed USING (customer_id)
    GROUP BY cluster_id
)
SELECT * FROM members JOIN clusters USING (cluster_id)

-- Share of customers with at least two distinct orders in a purchase month, per customer state.
WITH per_customer AS (
    SELECT customer_id, CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month,
           COUNT(DISTINCT order_id) AS orders
    FROM shop_orders
    WHERE order_purchase_timestamp IS NOT NULL AND customer_id IS NOT NULL
    GROUP BY 1, 2
), states AS (
    SELECT DISTINCT customer_id, customer_state FROM customers
)
SELECT p.month, s.customer_state, CAST(COUNT(*) AS BIGINT) AS customers,
       CAST(SUM(CASE WHEN p.orders >= 2 THEN 1 ELSE 0 END) AS BIGINT) AS repeat_customers,
       CAST(SUM(CASE WHEN p.orders >= 2 THEN 1 ELSE 0 END) AS DOUBLE) / CAST(COUNT(*) AS DOUBLE) * 100 AS repeat_share
FROM per_customer p
JOIN states s ON p.customer_id = s.customer_id
GROUP BY 1, 2
ORDER BY p.month, s.customer_state NULLS FIRST

-- Share of delivered orders that arrived after their estimate, per purchase month and customer state.
WITH j AS (
    SELECT CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS month, c.customer_state,
           CASE WHEN o.order_delivered_customer_date > o.order_estimated_delivery_date THEN 1 ELSE 0 END AS late
    FROM shop_orders o
    JOIN customers c ON o.customer_id = c.customer_id
    WHERE o.order_status = 'delivered'
      AND o.order_delivered_customer_date IS NOT NULL
      AND o.order_estimated_delivery_date IS NOT NULL
      AND o.order_purchase_timestamp IS NOT NULL
)
SELECT month, customer_state, CAST(COUNT(*) AS BIGINT) AS delivered_orders, CAST(SUM(late) AS BIGINT) AS late_orders,
       CAST(SUM(late) AS DOUBLE) / CAST(COUNT(*) AS DOUBLE) * 100 AS late_share
FROM j
GROUP BY 1, 2
ORDER BY month, customer_state NULLS FIRST

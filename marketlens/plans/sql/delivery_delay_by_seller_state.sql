-- Mean delivery delay in days per seller state, weighted per order line.
WITH j AS (
    SELECT s.seller_state,
           epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_estimated_delivery_date) AS us
    FROM shop_orders o
    JOIN order_items i ON o.order_id = i.order_id
    JOIN sellers s ON i.seller_id = s.seller_id
    WHERE o.order_delivered_customer_date IS NOT NULL
), g AS (
    SELECT seller_state, SUM(us) AS t, COUNT(us) AS n
    FROM j
    GROUP BY seller_state
    HAVING COUNT(*) >= 50
)
SELECT seller_state,
       CASE WHEN n = 0 THEN NULL
            ELSE CAST((CASE WHEN t < 0 THEN -1 ELSE 1 END)
                      * ((2 * abs(t) + 864000000 * n) // (2 * 864000000 * n)) AS DOUBLE) / 100
       END AS avg_delay_days
FROM g
ORDER BY avg_delay_days DESC NULLS FIRST

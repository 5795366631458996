-- Days from purchase to delivery rounded half away from zero to two places.
WITH d AS (
    SELECT order_id, epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp) AS t
    FROM shop_orders
)
SELECT order_id,
       CAST((CASE WHEN t < 0 THEN -1 ELSE 1 END) * ((2 * abs(CAST(t AS HUGEINT)) + 864000000) // 1728000000)
            AS DOUBLE) / 100 AS delivery_days
FROM d
